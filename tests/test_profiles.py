import pytest

from gapstar.plans import profiles as pf
from gapstar.sources.tables import RAW_TABLES, read_table
from oracle import assert_same, duckdb_rows


@pytest.fixture(scope="module")
def raw(spark, sf):
    return {t: read_table(spark, sf, t) for t in RAW_TABLES}


def test_company_profile(raw, sf):
    assert_same(pf.company_profile(raw["filings_raw"]), pf.COMPANY_PROFILE_SQL, sf)


def test_enrolment_profile(raw, sf):
    assert_same(pf.enrolment_profile(raw["enrolment_raw"]), pf.ENROLMENT_PROFILE_SQL, sf)


def test_indicator_profile(raw, sf):
    assert_same(pf.indicator_profile(raw["indicator_raw"]), pf.INDICATOR_PROFILE_SQL, sf)


@pytest.mark.parametrize("fn, sql", [
    (pf.raw_null_counts, pf.RAW_NULL_COUNTS_SQL),
    (pf.raw_distinct_counts, pf.RAW_DISTINCT_COUNTS_SQL),
    (pf.raw_numeric_ranges, pf.RAW_NUMERIC_RANGES_SQL),
    (pf.raw_category_domains, pf.RAW_CATEGORY_DOMAINS_SQL),
    (pf.raw_duplicate_rows, pf.RAW_DUPLICATE_ROWS_SQL),
])
def test_raw(raw, sf, fn, sql):
    assert_same(fn(raw), sql, sf)


def test_approx_within_five_percent(raw, sf):
    est = {(r.table_name, r.column_name): r.distinct_estimate for r in pf.approx_distinct_counts(raw).collect()}
    exact_sql = pf.RAW_DISTINCT_COUNTS_SQL.replace(
        "count(DISTINCT", "(0 * count(*) + count(DISTINCT").replace(
        "+ CAST(count(*) FILTER", ") + 0 * CAST(count(*) FILTER")
    _, rows = duckdb_rows(exact_sql, sf)
    assert len(rows) == len(est)
    for t, c, n in rows:
        e = est[(t, c)]
        assert abs(e - n) <= 0.05 * n, (t, c, e, n)
