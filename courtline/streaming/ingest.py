"""Continuous ingestion of landed rows with Structured Streaming.

Landed tables grow by new files.  Each stream reads them with the file source,
and every micro-batch, in ``foreachBatch``:

1. stores its rows below ``<store>/landed``, with the columns that the derived table
   needs, each date in a folder that only this micro-batch writes;
2. recomputes the derived table (games, player-games or projection pool) for
   exactly the dates in the batch from all rows stored for them, with the batch
   operators.

The derived table has one folder per date for all leagues, so the number of files
follows the calendar and not the number of leagues.

Rows of earlier micro-batches are never rewritten.  A stop at any moment is
followed by a replay of the same micro-batch, which replaces its own folders and
recomputes the same dates, so a restart neither loses nor repeats rows.

The operators choose each page's latest fetch, so rows may arrive in any order,
pages may be refetched days later, and a box page may arrive before its
scoreboard: its date is recomputed when the scoreboard arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from courtline.functions.joins import bounded_broadcast
from courtline.operators import box, games, projections
from courtline.session import checkpoint_root
from courtline.sources.daily import read_daily, write_daily
from courtline.sources.landed import SCHEMAS

DATES = {"box_rows": "game_date", "scoreboard_lines": "game_date", "projection_rows": "slate_date"}
SOURCE_FILES_MAX_ROWS = 100_000  # dates times files, few unless very many small files land

GAMES = "league BIGINT, game_date DATE, home STRING, away STRING, home_score INT, away_score INT"
PLAYER_GAMES = (
    "league BIGINT, game_date DATE, team STRING, player STRING, opp STRING, loc STRING, mp STRING, "
    "pts INT, trb INT, ast INT, stl INT, blk INT, tov INT, fp DOUBLE"
)
PROJECTIONS = (
    "league BIGINT, slate_date DATE, player STRING, pos STRING, team STRING, opp STRING, game STRING, "
    "fp DOUBLE, cost INT, value DOUBLE, minutes DOUBLE, pts DOUBLE, reb DOUBLE, ast DOUBLE, stl DOUBLE, "
    "blk DOUBLE, tov DOUBLE, is_pg INT, is_sg INT, is_sf INT, is_pf INT, is_c INT"
)


def landed_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of landed table ``name`` (a file or a folder of files below ``root``)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    rows = reader.parquet(f"{root.rstrip('/')}/{name}.parquet*")
    return rows.select(*_stored_columns(name), F.col("_metadata.file_path").alias("_src_file"))


def _stored_columns(name: str) -> list[str]:
    return box.USED_COLUMNS if name == "box_rows" else StructType.fromDDL(SCHEMAS[name]).names


def store_batch(store: str, name: str, rows: DataFrame, batch_id: int) -> None:
    """Store a micro-batch's rows of ``name``; a replay replaces exactly what it stored before."""
    (
        rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .hint("rebalance", DATES[name])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATES[name], "batch")
        .parquet(f"{store}/landed/{name}")
    )


def _stored_schema(name: str) -> StructType:
    landed = StructType.fromDDL(SCHEMAS[name])
    return StructType([landed[c] for c in _stored_columns(name)]).add("_src_file", "string").add("batch", "long")


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """All rows of ``name`` stored so far, with the micro-batch that stored them."""
    return spark.read.schema(_stored_schema(name)).parquet(f"{store}/landed/{name}")


def touched_rows(stored: dict[str, DataFrame], batch_id: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The dates a micro-batch stored rows for, and all stored rows of these, each landed file once.

    Only the folders of the touched dates are scanned; their list has one entry
    per calendar day at most.  A file that several micro-batches stored, as after
    the loss of a checkpoint, counts as the last of them stored it.
    """
    day = next(DATES[name] for name in stored)
    own = [rows.where(F.col("batch") == batch_id).select(day) for rows in stored.values()]
    touched = reduce(DataFrame.unionByName, own).distinct()
    days = [row[0] for row in touched.where(F.col(day).isNotNull()).collect()]
    found = {}
    for name, rows in stored.items():
        rows = rows.where(F.col(day).isin(days))
        last = bounded_broadcast(rows.groupBy(day, "_src_file").agg(F.max("batch").alias("batch")), SOURCE_FILES_MAX_ROWS)
        found[name] = rows.join(last, [day, "_src_file", "batch"], "left_semi").drop("_src_file", "batch")
    return touched, found


def _start(
    spark: SparkSession, stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
    store: str, names: Sequence[str], trigger: dict | None,
) -> StreamingQuery:
    checkpoint_root(spark)
    for name in names:  # a table without rows yet can be read
        empty = spark.createDataFrame([], _stored_schema(name))
        empty.write.mode("append").partitionBy(DATES[name], "batch").parquet(f"{store}/landed/{name}")
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return query.trigger(**(trigger or {"availableNow": True})).start()


def start_scoreboard_games(
    spark: SparkSession, root: str, team_map: DataFrame, store: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``<store>/games`` equal to scoreboard_games over every landed scoreboard line.

    Every stream needs a ``store`` of its own.
    """
    names = ["scoreboard_lines"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(store, "scoreboard_lines", batch, batch_id)
        touched, rows = touched_rows({"scoreboard_lines": read_stored(spark, store, "scoreboard_lines")}, batch_id)
        write_daily(games.scoreboard_games(rows["scoreboard_lines"], team_map), f"{store}/games", "game_date", touched, keys=())

    stream = landed_stream(spark, root, "scoreboard_lines", max_files)
    return _start(spark, stream, handle, checkpoint, store, names, trigger)


def read_games(spark: SparkSession, store: str) -> DataFrame:
    return read_daily(spark, f"{store}/games", GAMES, "game_date")


def start_box_scores(
    spark: SparkSession, root: str, team_map: DataFrame, store: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``<store>/player_games`` equal to ingest_box_scores over everything landed.

    Box rows and scoreboard lines arrive in one stream (their union), so each
    micro-batch sees both sides and recomputes every date either side touched.
    Every stream needs a ``store`` of its own.
    """
    names = ["box_rows", "scoreboard_lines"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name in names:
            rows = batch.where(F.col("_kind") == name).select(*_stored_columns(name), "_src_file")
            store_batch(store, name, rows, batch_id)
        touched, rows = touched_rows({name: read_stored(spark, store, name) for name in names}, batch_id)
        scored = box.ingest_box_scores(rows["box_rows"], games.scoreboard_games(rows["scoreboard_lines"], team_map))
        write_daily(scored, f"{store}/player_games", "game_date", touched, keys=())

    box_rows, lines = (landed_stream(spark, root, name, max_files).withColumn("_kind", F.lit(name)) for name in names)
    return _start(spark, box_rows.unionByName(lines, allowMissingColumns=True), handle, checkpoint, store, names, trigger)


def read_player_games(spark: SparkSession, store: str) -> DataFrame:
    return read_daily(spark, f"{store}/player_games", PLAYER_GAMES, "game_date").select(*box.PLAYER_GAME_COLUMNS)


def start_projections(
    spark: SparkSession, root: str, store: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``<store>/pool`` equal to ingest_projections over every landed projection row.

    Every stream needs a ``store`` of its own.
    """
    names = ["projection_rows"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(store, "projection_rows", batch, batch_id)
        touched, rows = touched_rows({"projection_rows": read_stored(spark, store, "projection_rows")}, batch_id)
        write_daily(projections.ingest_projections(rows["projection_rows"]), f"{store}/pool", "slate_date", touched, keys=())

    stream = landed_stream(spark, root, "projection_rows", max_files)
    return _start(spark, stream, handle, checkpoint, store, names, trigger)


def read_pool(spark: SparkSession, store: str) -> DataFrame:
    return read_daily(spark, f"{store}/pool", PROJECTIONS, "slate_date").select(*projections.POOL_COLUMNS)
