"""Hand cases: scalar functions, name keys, lookback windows, rosters and home/away orientation."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from courtline.functions.names import accented_letters, strip_accents, with_name_key
from courtline.functions.parsing import parse_salary, player_cell_fields
from courtline.functions.scoring import fp_tenths, tenths_to_points
from courtline.functions.teams import canonical_team
from courtline.operators import games, projections
from courtline.operators.box import drop_inactive


def _one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_fantasy_points(spark):
    row = spark.createDataFrame([(30, 10, 8, 1, 2, 4)], "pts INT, trb INT, ast INT, blk INT, stl INT, tov INT")
    assert row.select(tenths_to_points(fp_tenths()).alias("fp")).first().fp == 59.0


def test_inactive_rows(spark):
    rows = spark.createDataFrame([("34:12",), (None,), ("Did Not Play",), ("Not With Team",), ("did not play",)], "mp STRING")
    assert [r.mp for r in drop_inactive(rows).collect()] == ["34:12", None, "did not play"]


@pytest.mark.parametrize("raw,code", [("GS", "GSW"), ("CHA", "CHO"), ("BOS", "BOS"), ("UTAH", "UTA"), ("gs", "gs")])
def test_team_codes(spark, raw, code):
    assert _one(spark, canonical_team(F.col("v")), raw) == code


@pytest.mark.parametrize("text,value", [("$10,500", 10500), ("$3,500", 3500), ("10,500", 500), ("$abc", None)])
def test_salaries(spark, text, value):
    assert _one(spark, parse_salary(F.col("v")), text) == value


def test_player_cell(spark):
    cell = "\n x\n\tAl Doe  \n\n PG\t\nMIA\n @ \nBOS\n7:00\n"
    fields = player_cell_fields(F.col("v"))
    row = spark.createDataFrame([(cell,)], "v STRING").select(*[c.alias(k) for k, c in fields.items()]).first()
    assert (row.name, row.pos, row.team, row.opp, row.game) == ("Al Doe", "PG", "BOS", "MIA", "7:00")
    short = spark.createDataFrame([("a\nb",)], "v STRING").select(*[c.alias(k) for k, c in fields.items()]).first()
    assert (short.name, short.pos, short.team) == ("b", None, None)


NAMES = [
    ("Jokić Nikola", "Jokic Nikola"),
    ("Šarić Dario", "Saric Dario"),
    ("Đorđe Ørn", "Đorđe Ørn"),
    ("P.J. Tucker", "PJ Tucker"),
    ("Jaren Jackson Jr.", "Jaren Jackson"),
    ("Patrick Mills", "Patty Mills"),
    ("Patrick Mills Jr.", "Patrick Mills"),
    ("Nene", "Nene"),
    ("Nenê", "Nene"),
]


def test_name_keys(spark):
    # made-up alias table for the test
    aliases = spark.createDataFrame([("Patrick Mills", "Patty Mills")], "alias STRING, name STRING")
    names = spark.createDataFrame([(raw,) for raw, _ in NAMES], "raw STRING")
    got = {r.raw: r.name_key for r in with_name_key(names, "raw", aliases).collect()}
    assert got == dict(NAMES)


def test_lookback_window(spark):
    team_games = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1) + dt.timedelta(days=i), "BOS", "MIA", 100) for i in range(25)],
        "league BIGINT, game_date DATE, offense STRING, defense STRING, score INT",
    )
    as_of = spark.createDataFrame([(1, dt.date(2021, 1, 21))], "league BIGINT, as_of DATE")
    dates = sorted(r.game_date for r in games.game_history(team_games, as_of).collect())
    assert dates[0] == dt.date(2021, 1, 5) and dates[-1] == dt.date(2021, 1, 20) and len(dates) == 16
    early = spark.createDataFrame([(1, dt.date(2020, 12, 20), "BOS", "MIA", 100)], team_games.schema)
    before = spark.createDataFrame([(1, dt.date(2020, 12, 21))], "league BIGINT, as_of DATE")
    assert games.game_history(early, before).count() == 0


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "league BIGINT, game_date DATE, name_key STRING, team STRING")


def test_orientation(spark):
    pool = spark.createDataFrame(
        [(1, dt.date(2021, 1, 10), name, "PG", "GS", "BOS", 30.0, 5000) for name in ("Al Doe", "Bo Roe", "Cy Poe")],
        "league BIGINT, slate_date DATE, player STRING, pos STRING, team STRING, opp STRING, fp DOUBLE, cost INT",
    ).withColumns({flag: F.lit(0) for flag in projections.POSITION_FLAGS})
    roster = spark.createDataFrame(
        [(1, dt.date(2021, 1, 10), "Al Doe", "GSW"), (1, dt.date(2021, 1, 10), "Bo Roe", "BOS")],
        "league BIGINT, as_of DATE, player STRING, team STRING",
    )
    aliases = spark.createDataFrame([], "alias STRING, name STRING")
    got = {r.name: (r.loc, r.team, r.opp, r.player_team) for r in projections.prepare_projections(pool, roster, aliases).collect()}
    assert got == {
        "Al Doe": ("Home", "GSW", "BOS", "GSW"),
        "Bo Roe": ("Away", "BOS", "GSW", "BOS"),
        "Cy Poe": ("Away", "BOS", "GSW", "UNK"),
    }


def _python_key(raw, aliases):
    import unicodedata

    name = aliases.get(raw, raw)
    stripped = "".join(ch for ch in unicodedata.normalize("NFD", name) if unicodedata.category(ch) != "Mn")
    parts = stripped.split(" ")
    first = parts[0].replace(".", "")
    return first + " " + parts[1] if len(parts) >= 2 else first


def test_name_keys_match_the_rule_on_random_names(spark):
    import random

    rng = random.Random(5)
    # made-up names for the test: odd spacing, dots, tabs, composed and decomposed accents
    alphabet = ["a", "B", "z", " ", " ", ".", "\u00e9", "e\u0301", "\u00d8", "\u0110", "\u0142", "\t", "-", "'", "\u00f6"]
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    names += ["Patrick Mills", " Patrick Mills", "Patrick  Mills"]
    aliases = {"Patrick Mills": "Patty Mills"}
    alias_df = spark.createDataFrame(list(aliases.items()), "alias STRING, name STRING")
    df = spark.createDataFrame([(n,) for n in names], "raw STRING")
    got = {r.raw: r.name_key for r in with_name_key(df, "raw", alias_df).collect()}
    assert got == {n: _python_key(n, aliases) for n in names}


def test_player_cells_match_the_rule_on_random_cells(spark):
    import random

    rng = random.Random(9)
    # made-up cells for the test: random pieces separated by newlines, padded with spaces, tabs and blank lines
    words = ["A. Bee", "Al Bee", "PG", "C", "MIA", "@", "BOS", "7:00 PM", "", " ", "\t", "x\ry"]
    cells = ["\n".join(rng.choice(words) for _ in range(rng.randint(0, 10))) for _ in range(300)]
    fields = player_cell_fields(F.col("cell"))
    df = spark.createDataFrame([(c,) for c in cells], "cell STRING")
    got = {r.cell: (r.name, r.pos, r.team, r.opp, r.game) for r in df.select("cell", *[c.alias(k) for k, c in fields.items()]).collect()}

    def rule(cell):
        pieces = [p.strip(" \t") for p in cell.split("\n")]
        pieces = [p for p in pieces if p]
        get = lambda i: pieces[i] if i < len(pieces) else None
        return (get(1), get(2), get(5), get(3), get(6))

    assert got == {c: rule(c) for c in cells}


def test_every_accented_letter_loses_its_marks(spark):
    accented, plain = accented_letters()
    assert len(accented) == len(plain) > 1000 and "é" in accented and "Ø" not in accented
    names = [(c, f"x{c}y") for c in accented] + [("-", "e\u0301\u0323 Łuka"), ("-", "")]
    got = spark.createDataFrame(names, "letter string, name string").select("name", strip_accents(F.col("name")).alias("bare")).collect()
    for row in got:
        assert row.bare == "".join(c for c in unicodedata.normalize("NFD", row.name) if unicodedata.category(c) != "Mn")
