"""Larger tables get more tasks, and rows are not gathered or shuffled where a short summary does."""

import pytest
from pyspark.sql import functions as F

from gapstar.operators import keys, profile
from gapstar.plans import company, enrolment
from gapstar.sources import tables
from gapstar.sources.delivered import read_delivered

RAW = "ANNO string, AteneoCOD string, AteneoNOME string, DESC_FoET2013 string, Sesso string, ISC bigint, src_file string, src_line long"


def plan(df):
    return df._jdf.queryExecution().toString()


@pytest.fixture
def raw(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    rows = [("2019/2020", "1", "TOTALE ATENEI", "Law", "F", i, "a.csv", i) for i in range(2, 302)]
    return spark.createDataFrame(rows + rows[:10], RAW)


def test_keys_of_several_series(spark):
    rows = [("b.csv", 1, 1, 0), ("a.csv", 9, 2, 3), ("a.csv", 2, 0, 1), (None, 5, 1, 1)]
    df = spark.createDataFrame(rows, "src_file string, src_line long, x long, y long")
    found = keys.reserve_keys(df, [F.col("x"), F.col("y")], ["src_file", "src_line"], keys.source_buckets(lines_per_bucket=4), "k")
    assert {r.src_line: r.k for r in found.collect()} == {5: [1, 5], 2: [2, 6], 9: [2, 7], 1: [4, 10]}


def test_values_of_a_column_do_not_meet_in_one_task(spark, raw):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the table were too large for Spark to guess that few columns stay
    try:
        assert "SortMergeJoin" not in plan(profile.domains(raw))
    finally:
        spark.conf.set(threshold, before)


def test_repeated_rows_are_compared_in_more_tasks_for_larger_tables(raw):
    found = profile.duplicate_summary(raw)
    assert "hashpartitioning(src_file" in plan(found) and ", 32)" in plan(found)
    assert tuple(found.first()) == (310, 300, 10, 10)


def test_enrolment_totals_are_compared_in_more_tasks_for_larger_tables(raw):
    found = enrolment.enrolment_totals_check(raw)
    assert ", 32)" in plan(found)
    assert found.first().total == sum(range(2, 302))


def test_rows_are_numbered_in_more_tasks_for_larger_tables(raw, monkeypatch):
    stored = []
    monkeypatch.setattr(keys, "store", lambda df, purpose: stored.append(plan(df)) or tables.store(df, purpose))
    found = enrolment.sequential_row_key(raw).orderBy("row_key").collect()
    assert ", 32)" in stored[0]
    assert [r.row_key for r in found] == list(range(1, 311))
    assert [r.src_line for r in found] == sorted(r.src_line for r in found)


def test_counts_are_not_shuffled_with_the_rows_that_reserve_keys(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(keys, "store", lambda df, purpose: stored.append(
        df._jdf.queryExecution().executedPlan().toString()) or tables.store(df, purpose))
    df = spark.createDataFrame([("a.csv", 1, 2)], "src_file string, src_line long, x long")
    keys.reserve_keys(df, [F.col("x") * 3], ["src_file", "src_line"], keys.source_buckets(), "k")
    numbered, shuffled = stored[0].split("Exchange")
    assert "__n0" in numbered and "__n0" not in shuffled


def test_numbered_filings_are_not_shuffled_to_their_companies(spark):
    # made-up filings of a company in two sectors
    columns = ", ".join(f"`{c}` string" for c in company.SOURCE_COLUMNS) + ", src_file string, src_line long"
    raw = spark.createDataFrame([("A", sector, "R", *["1"] * 13, None, "a.csv", i) for i, sector in enumerate("xy")], columns)
    years = spark.createDataFrame([(1, 2019)], "id_anno long, valore long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        facts = company.company_fact(raw, spark.createDataFrame([], "nome string"), years)
        assert "SortMergeJoin" not in plan(facts) and facts.count() == 52
    finally:
        spark.conf.set(threshold, before)


def test_delivered_rows_are_put_in_order_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;y\n1;2\n1;2\n3;4\n")
    rows = read_delivered(spark, str(tmp_path), lambda header: header)
    assert "Window" not in plan(rows)
    assert sorted(r.src_line for r in rows.collect()) == [2, 2, 4]
