"""A hot group of copies: one page landed thousands of times gives the same result as one landing."""

from pyspark.sql import functions as F

from courtline.operators import box, games, projections
from courtline.sources.landed import read_table
from tests.conftest import sf_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_copies_of_a_hot_page_collapse(spark):
    root = sf_dir("sf0.001")
    rows = read_table(spark, root, "box_rows")
    team_map = read_table(spark, root, "team_map")
    day_games = games.scoreboard_games(read_table(spark, root, "scoreboard_lines"), team_map)
    page = rows.select("league", "game_date", "home").orderBy("game_date", "home").first()
    hot = rows.where(
        (F.col("league") == page.league) & (F.col("game_date") == page.game_date) & (F.col("home") == page.home)
    )
    copies = hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_copy")
    flooded = rows.unionByName(copies)
    assert flooded.count() > 5 * rows.count()
    assert _rows(box.ingest_box_scores(flooded, day_games)) == _rows(box.ingest_box_scores(rows, day_games))


def test_copies_in_a_projection_fetch_all_stay(spark):
    root = sf_dir("sf0.001")
    rows = read_table(spark, root, "projection_rows")
    slate = rows.select("league", "slate_date").orderBy("slate_date").first()
    one = rows.where((F.col("league") == slate.league) & (F.col("slate_date") == slate.slate_date))
    doubled = rows.unionByName(one)
    base = projections.ingest_projections(rows).where(F.col("slate_date") == slate.slate_date).count()
    again = projections.ingest_projections(doubled).where(F.col("slate_date") == slate.slate_date).count()
    assert again == 2 * base


def test_current_pages_law(spark):
    root = sf_dir("odd")
    rows = read_table(spark, root, "box_rows")
    current = box.latest_box_pages(rows)
    once = _rows(current)
    assert _rows(box.latest_box_pages(current)) == once
    # an older fetch of every page, with changed points, is ignored
    older = rows.withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 2 DAYS")).withColumn("pts", F.lit("99"))
    assert _rows(box.latest_box_pages(rows.unionByName(older))) == once
    # a later fetch of one page replaces exactly that page
    page = rows.select("league", "game_date", "home").orderBy("game_date", "home").first()
    key = (F.col("league") == page.league) & (F.col("game_date") == page.game_date) & (F.col("home") == page.home)
    newer = rows.where(key).withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 3 DAYS")).withColumn("pts", F.lit("7"))
    merged = box.merge_box_pages(current, box.current_box_rows(newer)).where(key)
    assert {r.pts for r in merged.collect()} == {"7"}
    assert merged.count() == current.where(key).count()
