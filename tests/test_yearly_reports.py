import pytest

from gapstar import jobs
from gapstar.plans import enrolment, indicator
from gapstar.plans import yearly_reports as yr
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (jobs.report_company_change, yr.REPORT_COMPANY_CHANGE_SQL),
    (jobs.report_sector_benchmark, yr.REPORT_SECTOR_BENCHMARK_SQL),
    (jobs.report_women_by_stage, yr.REPORT_WOMEN_BY_STAGE_SQL),
    (jobs.enrolment_totals_check, enrolment.ENROLMENT_TOTALS_CHECK_SQL),
    (jobs.indicator_revisions, indicator.INDICATOR_REVISIONS_SQL),
])
def test_equal_reference_sql(spark, sf, job, sql):
    assert assert_same(job(spark, sf), sql, sf) > 0


def test_benchmark_counts_ties_in_neither_side(spark):
    rows = [("a", 2020, "S", "m", 1.0), ("b", 2020, "S", "m", 3.0), ("c", 2020, "S", "m", 3.0), ("d", 2020, "S", "m", 9.0),
            ("e", 2020, "T", "m", 5.0), ("f", 2020, None, "m", 5.0), ("a", 2021, "S", "m", 2.0)]
    facts = spark.createDataFrame(rows, "azienda string, anno int, settore string, nome string, valore double")
    found = {(r.azienda, r.anno): (r.peers, r.median, r.lower, r.higher) for r in yr.sector_benchmark(facts).collect()}
    assert found == {("a", 2020): (4, 3.0, 0, 3), ("b", 2020): (4, 3.0, 1, 1), ("c", 2020): (4, 3.0, 1, 1),
                     ("d", 2020): (4, 3.0, 3, 0), ("e", 2020): (1, 5.0, 0, 0), ("a", 2021): (1, 2.0, 0, 0)}
    change, = yr.company_change(facts).collect()
    assert tuple(change) == ("a", "m", 2020, 1.0, 2021, 2.0, 1.0)
