"""Projection pool: typed rows per slate, name keys, team codes and orientation.

A slate is one league's player pool for one day.  The projection site lists the
game as 'away @ home' inside a multi-line player cell; a player's own side is
only known from the roster, so unknown players are taken to be away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.joins import lookup, together
from courtline.functions.names import with_name_key
from courtline.functions.parsing import parse_double, parse_salary, player_cell_fields, player_cell_pieces
from courtline.functions.teams import canonical_team
from courtline.operators.box import SUMMARY_ROWS

SLATE_KEYS = ["league", "slate_date"]
PROJECTION_CELLS = ["player", "fp", "cost", "value", "minutes", "pts", "reb", "ast", "stl", "blk", "tov"]
NUMERIC_CELLS = ["fp", "value", "minutes", "pts", "reb", "ast", "stl", "blk", "tov"]
POSITIONS = ["PG", "SG", "SF", "PF", "C"]
POSITION_FLAGS = {f"is_{p.lower()}": p for p in POSITIONS}

POOL_COLUMNS = [
    "league", "slate_date", "player", "pos", "team", "opp", "game",
    "fp", "cost", "value", "minutes", "pts", "reb", "ast", "stl", "blk", "tov",
    *POSITION_FLAGS,
]


def position_flags(pos: F.Column) -> dict[str, F.Column]:
    """One 0/1 column per lineup position; any other position sets none."""
    return {flag: F.coalesce((pos == F.lit(code)).cast("int"), F.lit(0)) for flag, code in POSITION_FLAGS.items()}


def type_projection_cells(rows: DataFrame, date_col: str = "slate_date") -> DataFrame:
    """Text projection rows (11 cells) -> the typed pool; rows with a null cell are dropped."""
    return _typed(rows.dropna(subset=PROJECTION_CELLS), date_col).withColumns(position_flags(F.col("pos"))).select(*POOL_COLUMNS)


def _typed(rows: DataFrame, date_col: str, *more: Column | str) -> DataFrame:
    """The fields and numbers of projection rows, and the columns ``more``."""
    fields = player_cell_fields("player")
    return rows.select(
        "league",
        F.col(date_col).alias("slate_date"),
        fields["name"].alias("player"),
        fields["pos"].alias("pos"),
        fields["team"].alias("team"),
        fields["opp"].alias("opp"),
        fields["game"].alias("game"),
        parse_double("fp").alias("fp"),
        parse_salary("cost").alias("cost"),
        *[parse_double(c).alias(c) for c in NUMERIC_CELLS if c != "fp"],
        *more,
    )


def ingest_projections(projection_rows: DataFrame) -> DataFrame:
    """Landed projection rows -> typed pool of each slate's latest fetch (repeated rows stay).

    Rows are typed first, then shuffled once, by slate, so later steps by slate
    find them together.
    """
    incomplete = F.greatest(*[F.col(c).isNull() for c in PROJECTION_CELLS]).alias("_incomplete")
    typed = _typed(projection_rows, "slate_date", "fetched_at", incomplete)
    latest = F.max("fetched_at").over(Window.partitionBy(*SLATE_KEYS))
    current = together(typed, *SLATE_KEYS).withColumn("_latest", latest).where((F.col("fetched_at") == F.col("_latest")) & ~F.col("_incomplete"))
    return current.withColumns(position_flags(F.col("pos"))).select(*POOL_COLUMNS)


def parse_player_cells(projection_rows: DataFrame) -> DataFrame:
    """Distinct player cells and their name, position, home team, away team and game time."""
    cells = projection_rows.where(F.col("player").isNotNull()).select(F.col("player").alias("cell")).distinct()
    fields = player_cell_fields("cell")
    return cells.select("cell", *[fields[k].alias(k) for k in ("name", "pos", "team", "opp", "game")])


def parse_salaries(projection_rows: DataFrame) -> DataFrame:
    """Distinct salary texts and their whole-dollar value."""
    texts = projection_rows.where(F.col("cost").isNotNull()).select(F.col("cost").alias("cost_text")).distinct()
    return texts.select("cost_text", parse_salary("cost_text").alias("cost"))


def seen_names(box_rows: DataFrame, projection_rows: DataFrame) -> DataFrame:
    """Every distinct player name written by either site (column ``raw``)."""
    box_names = box_rows.where(~F.col("starters").isin(*SUMMARY_ROWS)).select(F.col("starters").alias("raw"))
    proj_names = projection_rows.select(F.get(player_cell_pieces("player"), 1).alias("raw"))
    return box_names.unionByName(proj_names).where(F.col("raw").isNotNull()).distinct()


def normalize_names(box_rows: DataFrame, projection_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every seen name and its join key."""
    return with_name_key(seen_names(box_rows, projection_rows), "raw", aliases).select("raw", "name_key")


def translate_team_codes(team_map: DataFrame, projection_rows: DataFrame, saved_lineups: DataFrame) -> DataFrame:
    """Every distinct team code used by the sites and its canonical code."""
    pieces = player_cell_pieces("player")
    codes = (
        team_map.select(F.col("code").alias("raw_code"))
        .unionByName(projection_rows.select(F.explode(F.array(F.get(pieces, 3), F.get(pieces, 5))).alias("raw_code")))
        .unionByName(
            saved_lineups.select(F.explode(F.array("team", "opp", "player_team")).alias("raw_code"))
            .where(F.col("raw_code") != "UNK")
        )
        .where(F.col("raw_code").isNotNull())
        .distinct()
    )
    return codes.select("raw_code", canonical_team("raw_code").alias("code"))


def prepare_projections(pool: DataFrame, rosters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Name keys, canonical codes, roster team and side for every pool row.

    ``rosters`` has (league, as_of, player, team) with ``player`` a name key.
    A player on no roster gets team 'UNK', which never equals a listed team, so
    they count as away.  Away rows have team and opp swapped, so team is always
    the player's own side.
    """
    keyed = with_name_key(pool.withColumnRenamed("player", "name"), "name", aliases)
    r = rosters.select(
        "league", F.col("as_of").alias("slate_date"), F.col("player").alias("name_key"), F.col("team").alias("player_team")
    )
    joined = together(keyed, *SLATE_KEYS).join(lookup(r, SLATE_KEYS, "name_key", "player_team"), SLATE_KEYS, "left")
    listed_home = canonical_team("team")
    listed_away = canonical_team("opp")
    player_team = F.coalesce(F.try_element_at("found", F.col("name_key")), F.lit("UNK"))
    at_home = F.coalesce(player_team == listed_home, F.lit(False))
    return joined.select(
        "league", "slate_date", "name", "name_key", "pos",
        F.when(at_home, listed_home).otherwise(listed_away).alias("team"),
        F.when(at_home, listed_away).otherwise(listed_home).alias("opp"),
        player_team.alias("player_team"),
        F.when(at_home, F.lit("Home")).otherwise(F.lit("Away")).alias("loc"),
        "fp", "cost", *POSITION_FLAGS,
    )


def unmatched_projection_players(prepared: DataFrame) -> DataFrame:
    """Distinct projected players on no roster for their slate date."""
    return (
        prepared.where(F.col("player_team") == "UNK")
        .select("league", "slate_date", "name", "name_key")
        .distinct()
    )
