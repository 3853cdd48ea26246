"""Values at the edge of what is accepted: unreadable numbers, exact ties, unknown cities."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.functions.parsing import parse_double
from courtline.operators import archetypes, games


def test_only_numbers_written_in_digits_are_read(spark):
    cells = ["12.5", "-3", ".5", "7.", "NaN", "Infinity", "12d", "1f", "", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = [r["n"] for r in rows.orderBy("i").select(parse_double("cell").alias("n")).collect()]
    assert got == [12.5, -3.0, 0.5, 7.0] + [None] * 6


def test_a_mean_of_exactly_fifteen_does_not_qualify(spark):
    exact = [22.1, 4.6, 9.7, 23.6]  # adds up to 60 in tenths, and to a little more in floating point
    moments = spark.createDataFrame(
        [(1, "tie", float(np.sum(exact) / 4) + 2e-15), (1, "above", 15.025)], "league bigint, player string, fp_mean double"
    )
    assert [r["player"] for r in archetypes.qualified_players(moments).collect()] == ["above"]


def test_an_unknown_city_fails_even_when_games_are_only_counted(spark):
    day, at = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
    lines = [(1, day, 0, 6, line, city, 100, at) for line, city in enumerate(["Here", "Nowhere"])]
    schema = "league bigint, game_date date, table_no int, n_tables int, line int, city string, score int, fetched_at timestamp"
    lines = spark.createDataFrame(lines, schema)
    cities = spark.createDataFrame([("Here", "HER")], "city string, code string")
    with pytest.raises(Exception, match="unknown city: Nowhere"):
        games.game_count(games.scoreboard_games(lines, cities)).collect()
    known = cities.unionByName(cities.select(F.lit("Nowhere").alias("city"), F.lit("NOW").alias("code")))
    assert games.game_count(games.scoreboard_games(lines, known)).first()["games"] == 1
