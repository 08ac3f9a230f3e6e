"""Merging releases into the stored series table keeps everything that a release does not replace."""

from datetime import datetime

import pytest

from gapstar.plans.indicator import KEY, upsert_latest_release
from gapstar.sources.tables import stored_version, write_next_version


def release(spark, day, **years):
    """One series per key; ``years`` maps a year column to a value per key."""
    keys = sorted({key for values in years.values() for key in values})
    rows = [(key, *(v.get(key) for v in years.values()), "f", i, datetime(2024, 1, day)) for i, key in enumerate(keys)]
    columns = ", ".join(f"{y} string" for y in years)
    return spark.createDataFrame(rows, f"`{KEY}` string, {columns}, src_file string, src_line long, released_at timestamp")


def test_releases_with_other_columns_keep_the_rest(spark, tmp_path):
    table = str(tmp_path / "series")
    upsert_latest_release(spark, release(spark, 1, y2020={"a": "1", "b": "2"}, y2021={"a": "3", "b": "4"}), table)
    upsert_latest_release(spark, release(spark, 2, y2020={"a": "5"}), table)  # fewer columns
    newer = release(spark, 3, y2021={"c": "6"}, y2022={"c": "7"})  # a new year
    wanted = {("a", "5", None, None), ("b", "2", "4", None), ("c", None, "6", "7")}
    for _ in range(2):  # the same release again changes nothing
        current = upsert_latest_release(spark, newer, table)
        assert {tuple(r) for r in current.select(f"`{KEY}`", "y2020", "y2021", "y2022").collect()} == wanted


def test_a_failed_or_second_write_leaves_the_table(spark, tmp_path):
    table = str(tmp_path / "numbers")
    assert stored_version(spark, table) == (0, None)
    write_next_version(spark.range(3), table, 0)
    with pytest.raises(Exception, match="(?i)already exists"):
        write_next_version(spark.range(9), table, 0)
    (tmp_path / "numbers" / "version-2").mkdir()  # begun, never completed
    version, rows = stored_version(spark, table)
    assert (version, rows.count()) == (2, 3)
    assert write_next_version(spark.range(4), table, version).count() == 4
