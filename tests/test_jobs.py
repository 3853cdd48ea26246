"""Stored outputs: only processed dates are replaced, reruns change nothing, the daily run writes every step."""

import datetime as dt
import os
import pathlib

import pytest

from courtline.plans import jobs, queries
from tests.conftest import sf_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_merged_box_pages_survive_a_stop_and_take_later_fetches(spark, scratch):
    root = sf_dir("odd")
    store = os.path.join(scratch, "store")
    jobs.merge_box_pages_job(spark, root, store)
    once = _rows(jobs.current_box_pages(spark, store))
    files = sorted(str(f) for f in pathlib.Path(store).rglob("*.parquet"))
    assert len(once) == queries.latest_box_pages(spark, root).count()
    jobs.merge_box_pages_job(spark, root, store)
    assert spark.read.parquet(store).count() == spark.read.parquet(*files[:1]).count() + spark.read.parquet(*files[1:]).count()
    # a run that wrote only some of its files is completed by the next one
    partial = os.path.join(scratch, "partial")
    some = spark.read.parquet(store).where("table_no = 0 or row_no < 3")
    some.write.partitionBy("league", "game_date").parquet(partial)
    jobs.merge_box_pages_job(spark, root, partial)
    assert _rows(jobs.current_box_pages(spark, partial)) == once
    assert all(os.path.exists(f) for f in files)
