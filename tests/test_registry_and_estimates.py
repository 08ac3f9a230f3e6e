import json
from datetime import datetime
from glob import glob

import pytest

from gapstar import jobs
from gapstar.plans import indicator, pay_ratio, publication, registry
from gapstar.plans.company import NAME
from gapstar.plans.reports import PAY
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [(jobs.company_registry, registry.COMPANY_REGISTRY_SQL),
                                      (jobs.report_gap_forecast, indicator.REPORT_GAP_FORECAST_SQL)])
def test_equal_reference_sql(spark, sf, job, sql):
    assert assert_same(job(spark, sf), sql, sf) > 0


def test_registry_joins_spellings(spark):
    def filings(*names):
        return spark.createDataFrame([(n, "f", i) for i, n in names], f"{NAME} string, src_file string, src_line long")

    first = filings((1, '"Velò S.p.A." '), (2, "VELO SPA"), (2, "VELO SPA"), (3, None), (4, " -"), (5, "Straße 1"))
    second = filings((1, "Velò S.p.A."), (2, "VELO SPA"), (3, "E.X. Srl"), (4, "STRASSE-1"))
    excluded = spark.createDataFrame([("ex srl",), ("?",), (None,)], "nome string")
    assert {tuple(r) for r in registry.company_registry(excluded, first, second).collect()} == {
        ('"Velò S.p.A." ', "VELO SPA", 1), ("Velò S.p.A.", "VELO SPA", 1), ("VELO SPA", "VELO SPA", 2),
        ("Straße 1", "STRASSE-1", 1), ("STRASSE-1", "STRASSE-1", 1)}


def test_forecast_of_made_up_gaps(spark):
    def series(geo, *values):
        return (f"A,EMP,Y20,PCT_PT,{geo}", *values, "f", 1, datetime(2024, 1, 1))

    rows = [series("down", "12", "10 b", ":", "6"), series("up", "1", "2", "3", ":"), series("flat", "5", "5", "5", "5"),
            series("even", "0", "0", "0", ": c"), series("once", ":", "4", ":", ":"), series("negative", "-3", "-2", ":", ":")]
    raw = spark.createDataFrame(rows, "freq_wstatus_age_unit_geo string, y2009 string, y2010 string, y2011 string, "
                                      "y2012 string, src_file string, src_line long, released_at timestamp_ntz")
    found = {r.geo: (r.years, r.last_year, round(r.slope, 9), round(r.fitted, 9), r.parity_year and round(r.parity_year, 6))
             for r in indicator.report_gap_forecast(raw).collect()}
    assert found == {"down": (3, 2012, -2, 6, 2015), "up": (3, 2011, 1, 3, None), "flat": (4, 2012, 0, 5, None),
                     "even": (3, 2011, 0, 0, 2011), "negative": (2, 2010, 1, -2, 2012)}


def test_estimates_ignore_the_filing_itself(spark):
    def estimates(own):
        rows = [("a", 2020, "S", "R", own), ("a", 2021, "S", "R", 80.1), ("a", 2022, "S", "R", None), ("b", 2020, "S", "R", 95.3),
                ("c", 2020, "S", None, None), ("d", 2020, None, None, 70.7), ("e", 2020, None, None, None)]
        current = spark.createDataFrame(rows, f"azienda string, anno int, settore string, regione string, {PAY} double")
        return {(r.azienda, r.anno): r.estimate for r in pay_ratio.pay_ratio_estimates(current).collect()}

    first, second = estimates(90.3), estimates(-1e300)
    assert first["a", 2020] == second["a", 2020] == 80.1
    assert first["a", 2021] == 90.3 and first["a", 2022] == pytest.approx(85.2)
    assert first["b", 2020] == pytest.approx(85.2) and first["c", 2020] == pytest.approx((90.3 + 80.1 + 95.3) / 3)
    assert first["e", 2020] == 70.7 and first["d", 2020] == pytest.approx((90.3 + 80.1 + 95.3) / 3)


def test_estimates_miss_by_less_than_half_the_spread(spark, sf):
    error = pay_ratio.estimate_error(jobs.pay_ratio_estimates(spark, sf)).first()
    assert error.filings >= 50 and error.error <= error.spread / 2


def test_publication_replaces_the_one_before_as_a_whole(spark, tmp_path):
    out = str(tmp_path / "page")
    text = 'Città "A";\r\n b '
    table = spark.createDataFrame([(text, None), (None, 1.5)], "settore string, pct double")
    reports = {"shares": table, "none": table.where("pct > 9")}
    published = publication.publish_reports(spark, reports, out).collect()
    assert {(r.report, r.row_count) for r in published} == {("shares", 2), ("none", 0)}
    location = next(r.location for r in published if r.report == "shares")
    lines = [json.loads(line) for file in sorted(glob(f"{location}/part-*")) for line in open(file, encoding="utf-8")]
    assert lines == [{"settore": None, "pct": 1.5}, {"settore": text, "pct": None}]
    with pytest.raises(Exception, match="made to fail"):
        publication.publish_reports(spark, reports | {"bad": table.selectExpr("raise_error('made to fail') AS x")}, out)
    assert publication.published_reports(spark, out).collect() == published
    assert {r.location for r in publication.publish_reports(spark, reports, out).collect()}.isdisjoint(r.location for r in published)


def test_all_reports_are_published(spark, sf):
    published = {r.report: r.row_count for r in jobs.publish_reports(spark, sf).collect()}
    assert len(published) == 8 and published["report_gap_ranking"] == jobs.report_gap_ranking(spark, sf).count()
    assert published["report_board_share"] == jobs.report_board_share(spark, sf).count()
