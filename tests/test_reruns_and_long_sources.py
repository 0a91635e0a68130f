"""Stored datasets after narrower runs, code metrics of long and tricky sources, and UTC text in other time zones."""

import time

import pytest
from pyspark.sql import functions as F

from fixlens.functions.text import strip_code_blocks
from fixlens.functions.times import utc_iso_text
from fixlens.operators.metrics import code_metric_columns
from fixlens.plans import storage


def test_a_run_returns_and_leaves_only_its_own_rows(spark):
    folder = storage.fresh_folder(spark, "rerun-test")
    table = lambda rows: spark.createDataFrame(rows, "Key string, Project string")
    scope = lambda *names: spark.createDataFrame([(n,) for n in names], "Project string")
    stored = lambda df: sorted(map(tuple, df.collect()))
    wide = [("A-1", "A"), ("A-2", "A"), ("B-1", "B"), ("007-1", "007")]
    assert stored(storage.write_dataset(table(wide), folder, "log", scope("A", "B", "007"))) == sorted(wide)
    # Project B has no rows in the narrower run, and 007 left the registry.
    assert stored(storage.write_dataset(table([("A-1", "A")]), folder, "log", scope("A", "B"))) == [("A-1", "A")]
    assert stored(storage.read_dataset(spark, folder, "log", ["Key", "Project"])) == [("007-1", "007"), ("A-1", "A")]


@pytest.fixture(scope="module")
def metrics(spark):
    def of(name, source):
        df = spark.createDataFrame([(name, source)], "name string, source string")
        return df.select(*code_metric_columns(F.col("name"), F.col("source"))).first()
    return of


def test_metrics_of_long_literals_and_tables(metrics):
    assert metrics("a.js", 'x = "' + "y" * 200_000 + '";').NoTokens == 4
    assert metrics("a.c", "int t[] = {" + ", ".join(map(str, range(50_000))) + "};").NoMethods == 0
    assert metrics("a.py", "x = '''" + "y # '\n" * 30_000 + "'''\n").LoC == 1


def test_strings_and_comments_hide_each_other(metrics):
    found = metrics("a.java", 'void f() {\n g("http://x"); if (a && b) { h(); } // "no string\n /* if */ }')
    assert (found.NoMethods, found.LoC, found.CyC) == (1, 3, 3)
    assert metrics("a.py", "def f():\n  return '# no comment' or 1  # it's one\n").CyC == 2


def test_unclosed_code_blocks_take_linear_time(spark):
    text = "{code:java} " + "a { b } " * 130_000
    start = time.time()
    assert spark.createDataFrame([(text,)], "t string").select(strip_code_blocks(F.col("t"))).first()[0] == text
    assert time.time() - start < 10


def test_utc_text_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = spark.sql("select timestamp_seconds(c) t from values (1552185000), (-1), (null) v(c)")
        assert [r[0] for r in times.select(utc_iso_text(F.col("t"))).collect()] == ["2019-03-10T02:30:00+00:00", "1969-12-31T23:59:59+00:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
