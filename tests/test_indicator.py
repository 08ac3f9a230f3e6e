from datetime import datetime

import pytest

from gapstar.plans import indicator as ind
from gapstar.sources.tables import read_table
from oracle import assert_same


@pytest.fixture(scope="module")
def raw(spark, sf):
    return read_table(spark, sf, "indicator_raw")


@pytest.fixture(scope="module")
def year_dim(spark, sf):
    return read_table(spark, sf, "year_dim")


def test_clean(raw, sf):
    assert_same(ind.indicator_clean(raw), ind.INDICATOR_CLEAN_SQL, sf)


def test_long(raw, sf):
    assert_same(ind.indicator_long(raw), ind.INDICATOR_LONG_SQL, sf)


def test_dimensions(raw, sf):
    assert_same(ind.indicator_dimensions(raw), ind.INDICATOR_DIMENSIONS_SQL, sf)


def test_fact(raw, year_dim, sf):
    assert_same(ind.indicator_fact(raw, year_dim), ind.INDICATOR_FACT_SQL, sf)


def test_fact_legacy(raw, year_dim, sf):
    assert_same(ind.indicator_fact_legacy(raw, year_dim), ind.INDICATOR_FACT_LEGACY_SQL, sf)


@pytest.mark.parametrize("fn, sql", [
    (ind.indicator_flag_summary, ind.INDICATOR_FLAG_SUMMARY_SQL),
    (ind.indicator_legacy_loss, ind.INDICATOR_LEGACY_LOSS_SQL),
    (ind.indicator_key_check, ind.INDICATOR_KEY_CHECK_SQL),
    (ind.latest_release, ind.INDICATOR_LATEST_RELEASE_SQL),
])
def test_single_table(raw, sf, fn, sql):
    assert_same(fn(raw), sql, sf)


def test_orphan_years(raw, year_dim, sf):
    assert_same(ind.indicator_orphan_years(raw, year_dim), ind.INDICATOR_ORPHAN_YEARS_SQL, sf)


def test_cell_rules(spark):
    """Values and flags split as the series files write them."""
    schema = "freq_wstatus_age_unit_geo string, y2019 string, y2020 string, y2030 string, " \
             "src_file string, src_line long, released_at timestamp_ntz"
    rows = [("A,WORK,Y20,PT,XX", "4.5 ", "4.7 b", "7.1 d", "f", 2, None),
            ("A,IDLE,Y20,PT,EU_1", ": ", "0.3 bu", ": u", "f", 3, None)]
    raw = spark.createDataFrame(rows, schema)
    years = spark.createDataFrame([(1, 2019), (2, 2020)], "id_anno long, valore long")
    got = sorted(tuple(r) for r in ind.indicator_fact(raw, years).collect())
    assert got == [
        (1, "XX_WORK_Y20_A_PT", 1, 1, 1, 4.5, "XX", None),
        (2, "EU_1_IDLE_Y20_A_PT", 2, 1, 1, None, "EU_1", None),
        (3, "XX_WORK_Y20_A_PT", 1, 2, 1, 4.7, "XX", "b"),
        (4, "EU_1_IDLE_Y20_A_PT", 2, 2, 1, 0.3, "EU_1", "bu"),
        (5, "XX_WORK_Y20_A_PT", 1, None, 1, 7.1, "XX", "d"),
        (6, "EU_1_IDLE_Y20_A_PT", 2, None, 1, None, "EU_1", "u"),
    ]
    legacy = [r.valore for r in ind.indicator_fact_legacy(raw, years).orderBy("id_observation").collect()]
    assert legacy == [4.5, None, 4.7, None, None, None]


def test_long_key_fails(spark):
    raw = spark.createDataFrame([("A,B,C,D,E,F", "1", "f", 2, None)],
                                "freq_wstatus_age_unit_geo string, y2019 string, src_file string, src_line long, "
                                "released_at timestamp_ntz")
    with pytest.raises(Exception):
        ind.indicator_long(raw).collect()


def test_report_gap_by_year(raw, sf):
    assert_same(ind.report_gap_by_year(raw), ind.REPORT_GAP_BY_YEAR_SQL, sf)


def test_report_gap_by_year_side_by_side(spark):
    schema = "freq_wstatus_age_unit_geo string, y2019 string, y2020 string, src_file string, src_line long, " \
             "released_at timestamp_ntz"
    rows = [("A,WORK,Y20,PCT_PT,XX_ALL", "1.0", "2.0 b", "f", 2, datetime(2020, 1, 1)),
            ("A,WORK,Y20,PCT_PT,XX_ALL", "1.5", "2.5", "f", 3, datetime(2021, 1, 1)),
            ("A,IDLE,Y20,PCT_PT,XX_ALL", ":", "0.3 u", "f", 4, datetime(2020, 1, 1)),
            ("A,IDLE,Y20,PCT,XX_ALL", "9", "9", "f", 5, datetime(2020, 1, 1))]
    raw = spark.createDataFrame(rows, schema)
    out = ind.report_gap_by_year(raw, measures=["WORK_Y20", "IDLE_Y20"]).orderBy("anno").collect()
    assert [tuple(r) for r in out] == [(2019, 1.5, None), (2020, 2.5, 0.3)]


def test_report_gap_ranking(raw, sf):
    assert_same(ind.report_gap_ranking(raw), ind.REPORT_GAP_RANKING_SQL, sf)


def test_report_gap_ranking_ties_and_withdrawn_values(spark):
    schema = "freq_wstatus_age_unit_geo string, y2019 string, y2020 string, src_file string, src_line long, " \
             "released_at timestamp_ntz"
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    rows = [("A,WORK,Y20,PCT_PT,XX_ALL", "1.0", "2.0", "f", 2, old),
            ("A,WORK,Y20,PCT_PT,XX_ALL", "1.0", ":", "g", 2, new),
            ("A,WORK,Y20,PCT_PT,AA", "3.5 b", "4.0", "f", 3, old),
            ("A,WORK,Y20,PCT_PT,BB", "3.5", " : u", "f", 4, old),
            ("A,WORK,Y20,PCT_PT,BB", "3.5", " : u", "f", 4, old),
            ("A,WORK,Y20,PCT_PT,AA,MORE", "9", "9", "f", 5, old),
            ("A,WORK,Y20,PCT_PT", "9", "9", "f", 6, old),
            ("A,WORK,Y20,PCT,AA", "9", "9", "f", 7, old)]
    out = ind.report_gap_ranking(spark.createDataFrame(rows, schema)).orderBy("anno", "geo").collect()
    assert [tuple(r)[2:] for r in out] == [
        (2019, "AA", 3.5, 2.5, 1), (2019, "BB", 3.5, 2.5, 1), (2019, "XX_ALL", 1.0, 0.0, 3), (2020, "AA", 4.0, None, 1)]
