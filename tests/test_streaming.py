"""Streams: rows split into files arriving in any order, with a restart, end equal to the batch jobs."""

import contextlib
import io
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from courtline.operators import box, games, projections
from courtline.sources.landed import read_table, table_path
from courtline.streaming import ingest as streams
from tests.conftest import sf_dir


def _split(src_root, name, dest_root, pieces, seed):
    """Write table ``name`` as ``pieces`` files of randomly assigned rows; returns the file paths."""
    table = pq.read_table(table_path(src_root, name))
    rng = random.Random(seed)
    owner = [rng.randrange(pieces) for _ in range(table.num_rows)]
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    for p in range(pieces):
        idx = [i for i, o in enumerate(owner) if o == p]
        path = os.path.join(folder, f"part-{p:03d}.parquet")
        paths.append((path, table.take(idx)))
    rng.shuffle(paths)
    return paths


def _land(files):
    for path, rows in files:
        pq.write_table(rows, path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_box_stream_with_restart_equals_batch(spark, scratch, folder):
    src = sf_dir(folder)
    landing = os.path.join(scratch, "landing")
    box_files = _split(src, "box_rows", landing, 6, 1)
    line_files = _split(src, "scoreboard_lines", landing, 4, 2)
    team_map = read_table(spark, src, "team_map")
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")

    # first wave: half the files, processed one file per micro-batch
    _land(box_files[:3] + line_files[:2])
    streams.start_box_scores(spark, landing, team_map, store, checkpoint, max_files=1).awaitTermination()
    # second wave after a stop: the restarted query picks up only the new files
    _land(box_files[3:] + line_files[2:])
    streams.start_box_scores(spark, landing, team_map, store, checkpoint, max_files=2).awaitTermination()

    expected = box.ingest_box_scores(read_table(spark, src, "box_rows"), games.scoreboard_games(read_table(spark, src, "scoreboard_lines"), team_map))
    assert _rows(streams.read_player_games(spark, store)) == _rows(expected)


def test_games_and_projection_streams_equal_batch(spark, scratch):
    src = sf_dir("odd")
    landing = os.path.join(scratch, "landing")
    line_files = _split(src, "scoreboard_lines", landing, 5, 3)
    proj_files = _split(src, "projection_rows", landing, 5, 4)
    team_map = read_table(spark, src, "team_map")
    _land(line_files[:2] + proj_files[:3])
    streams.start_scoreboard_games(spark, landing, team_map, scratch + "/g", scratch + "/gc", max_files=1).awaitTermination()
    streams.start_projections(spark, landing, scratch + "/p", scratch + "/pc", max_files=1).awaitTermination()
    _land(line_files[2:] + proj_files[3:])
    streams.start_scoreboard_games(spark, landing, team_map, scratch + "/g", scratch + "/gc", max_files=1).awaitTermination()
    streams.start_projections(spark, landing, scratch + "/p", scratch + "/pc", max_files=1).awaitTermination()

    assert not [f for f in os.listdir(scratch + "/g/games") if f.startswith("league=")]  # folders follow the calendar only
    assert _rows(streams.read_games(spark, scratch + "/g")) == _rows(
        games.scoreboard_games(read_table(spark, src, "scoreboard_lines"), team_map)
    )
    assert _rows(streams.read_pool(spark, scratch + "/p")) == _rows(
        projections.ingest_projections(read_table(spark, src, "projection_rows"))
    )


def test_stop_between_the_writes_loses_nothing(spark, scratch, monkeypatch):
    src = sf_dir("odd")
    landing = os.path.join(scratch, "landing")
    files = _split(src, "scoreboard_lines", landing, 4, 5)
    team_map = read_table(spark, src, "team_map")
    run = (spark, landing, team_map, scratch + "/store", scratch + "/checkpoint")
    _land(files[:2])
    streams.start_scoreboard_games(*run).awaitTermination()
    _land(files[2:])

    def stop(*_args, **_options):
        raise RuntimeError("stopped before the derived table was written")

    with monkeypatch.context() as patched:
        patched.setattr(streams, "write_daily", stop)
        with pytest.raises(StreamingQueryException):
            streams.start_scoreboard_games(*run).awaitTermination()
    streams.start_scoreboard_games(*run).awaitTermination()

    stored = streams.read_stored(spark, scratch + "/store", "scoreboard_lines")
    assert stored.count() == read_table(spark, src, "scoreboard_lines").count()
    assert _rows(streams.read_games(spark, scratch + "/store")) == _rows(
        games.scoreboard_games(read_table(spark, src, "scoreboard_lines"), team_map)
    )


def test_only_touched_dates_are_scanned(spark, scratch):
    lines = read_table(spark, sf_dir("sf0.001"), "scoreboard_lines").withColumns(
        {"_src_file": F.lit("file"), "_src_row": F.monotonically_increasing_id()}
    )
    days = [row[0] for row in lines.select("game_date").distinct().orderBy("game_date").limit(3).collect()]
    streams.store_batch(scratch, "scoreboard_lines", lines.where(F.col("game_date") != days[1]), 0)
    streams.store_batch(scratch, "scoreboard_lines", lines.where(F.col("game_date") == days[1]), 1)
    stored = {"scoreboard_lines": streams.read_stored(spark, scratch, "scoreboard_lines")}
    touched, found = streams.touched_rows(stored, 1)
    assert {row["game_date"] for row in touched.collect()} == {days[1]}
    rows = found["scoreboard_lines"]
    assert {row[0] for row in rows.select("game_date").distinct().collect()} == {days[1]}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        rows.explain("formatted")
    scans = [line for line in plan.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert any(str(days[1]) in scan for scan in scans)


def test_a_file_stored_by_two_batches_counts_once_and_is_not_shuffled_for_it(spark, scratch):
    rows = read_table(spark, sf_dir("sf0.001"), "projection_rows").withColumn("_src_file", F.lit("file"))
    streams.store_batch(scratch, "projection_rows", rows, 0)
    streams.store_batch(scratch, "projection_rows", rows, 1)
    _, found = streams.touched_rows({"projection_rows": streams.read_stored(spark, scratch, "projection_rows")}, 1)
    once = found["projection_rows"]
    assert _rows(once) == _rows(rows.select(*once.columns))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        once.select("player").explain()
    assert "SortMergeJoin" not in plan.getvalue() and "player" not in plan.getvalue().split("BroadcastExchange")[1]
