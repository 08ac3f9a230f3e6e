"""The jobs on the small tables full of nulls, repeated rows and repeated keys.

Every company, indicator and profile job must still equal its reference SQL.
The enrolment jobs must fail there: some national-total rows carry an academic
year that cannot be read, and a silent guess would misplace their students.
"""

import os

import pytest

from gapstar.plans import company as co
from gapstar.plans import enrolment as en
from gapstar.plans import indicator as ind
from gapstar.plans import profiles as pf
from gapstar.plans import reports as rp
from gapstar.sources.tables import RAW_TABLES, read_table
from oracle import assert_same


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def t(spark, odd):
    names = (*RAW_TABLES, "year_dim", "excluded_names")
    return {n: read_table(spark, odd, n) for n in names}


def test_company_star(t, odd):
    raw, ex, yd = t["filings_raw"], t["excluded_names"], t["year_dim"]
    assert_same(co.company_wide(raw, ex), co.COMPANY_WIDE_SQL, odd)
    assert_same(co.company_entities(raw, ex), co.COMPANY_ENTITIES_SQL, odd)
    assert_same(co.company_fact(raw, ex, yd), co.COMPANY_FACT_SQL, odd)
    assert_same(co.company_fact_quality(raw, ex), co.COMPANY_FACT_QUALITY_SQL, odd)
    assert_same(co.company_name_conflicts(raw, ex), co.COMPANY_NAME_CONFLICTS_SQL, odd)


def test_company_reports(t, odd):
    raw, ex = t["filings_raw"], t["excluded_names"]
    sectors, regions = co.sector_dimension(raw), co.region_dimension(raw)
    entities = co.company_entities(raw, ex, sectors, regions)
    fact, companies = co.fact_cells(raw, ex, entities), rp.named_companies(entities, sectors, regions)
    assert_same(rp.report_board_share(fact, companies), rp.REPORT_BOARD_SHARE_SQL, odd)
    assert_same(rp.report_pay_disclosure(fact, companies), rp.REPORT_PAY_DISCLOSURE_SQL, odd)
    assert_same(rp.report_leadership_gap(fact, companies), rp.REPORT_LEADERSHIP_GAP_SQL, odd)


def test_indicator_star(t, odd):
    raw, yd = t["indicator_raw"], t["year_dim"]
    assert_same(ind.indicator_clean(raw), ind.INDICATOR_CLEAN_SQL, odd)
    assert_same(ind.indicator_fact(raw, yd), ind.INDICATOR_FACT_SQL, odd)
    assert_same(ind.latest_release(raw), ind.INDICATOR_LATEST_RELEASE_SQL, odd)


def test_profiles(t, odd):
    raws = {n: t[n] for n in RAW_TABLES}
    assert_same(pf.company_profile(t["filings_raw"]), pf.COMPANY_PROFILE_SQL, odd)
    assert_same(pf.raw_distinct_counts(raws), pf.RAW_DISTINCT_COUNTS_SQL, odd)
    assert_same(pf.raw_duplicate_rows(raws), pf.RAW_DUPLICATE_ROWS_SQL, odd)


def test_enrolment_fails_on_unreadable_total_years(t):
    with pytest.raises(Exception, match="unreadable academic year"):
        en.enrolment_fact(t["enrolment_raw"], t["year_dim"]).collect()
    # The quarantine job lists the rows with unreadable years instead of failing.
    assert en.enrolment_bad_years(t["enrolment_raw"]).count() > 0
