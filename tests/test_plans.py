"""Plan checks: no Python evaluation, filters pushed to the scan, unused columns pruned."""

import os

import pytest

from gapstar import jobs


@pytest.fixture(scope="module")
def sf():
    """Plans do not depend on table size, so the smallest tables do."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def unstored(monkeypatch):
    """Numberings and profiles that keep their input in the plan instead of storing it, to see all of a job."""
    for module in ("keys", "profile"):
        monkeypatch.setattr(f"gapstar.operators.{module}.store", lambda df, purpose: df)


# Jobs whose plans are inspected without running them; a job that writes its tables is
# checked through its ``_plan`` variant, the plan it writes.
PLAN_ONLY = [
    "company_profile", "company_wide", "company_dimensions", "company_entities", "company_fact",
    "company_name_conflicts", "filings_invalid_metrics", "enrolment_years", "enrolment_fields",
    "enrolment_fact", "enrolment_fact_long", "enrolment_by_university", "enrolment_bad_years",
    "enrolment_sex_labels", "report_enrolment_by_field", "enrolment_profile", "sequential_key",
    "indicator_clean", "indicator_dimensions", "indicator_long", "indicator_fact", "indicator_fact_legacy",
    "indicator_orphan_years", "indicator_flag_summary", "indicator_legacy_loss", "indicator_key_check",
    "indicator_profile", "report_gap_by_year", "report_gap_ranking", "raw_null_counts", "raw_distinct_counts", "raw_category_domains",
    "raw_numeric_ranges", "approx_distinct_counts", "raw_duplicate_rows", "report_headcount_by_sector",
    "report_board_share", "report_manager_share", "report_pay_disclosure", "report_region_average",
    "report_leadership_gap",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def job_plan(name):
    return getattr(jobs, f"{name}_plan", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_evaluation(spark, sf, unstored, name):
    text = plan(job_plan(name)(spark, sf))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, f"{name} evaluates Python: {node}"


def test_national_total_filter_reaches_scan(spark, sf, unstored):
    text = plan(jobs.enrolment_fields_plan(spark, sf))
    assert "PushedFilters: [IsNotNull(AteneoNOME), EqualTo(AteneoNOME,TOTALE ATENEI)]" in text


def test_unused_columns_are_not_read(spark, sf, unstored):
    text = plan(jobs.enrolment_fact_plan(spark, sf))
    for line in text.splitlines():
        if "enrolment_raw.parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema:")[1]
            assert "loaded_at" not in schema and "AteneoCOD" not in schema


def test_company_wide_reads_no_remarks(spark, sf):
    text = plan(jobs.company_wide_plan(spark, sf))
    reads = [ln.split("ReadSchema:")[1] for ln in text.splitlines() if "filings_raw" in ln and "ReadSchema" in ln]
    assert reads and all("Note" not in r and "received_at" not in r for r in reads)


def test_numbered_rows_are_not_worked_out_again(spark, sf):
    assert plan(jobs.company_fact_plan(spark, sf)).count("filings_raw.parquet") <= 2


def test_profiles_read_their_table_once(spark, sf):
    assert "filings_raw.parquet" not in plan(jobs.company_profile(spark, sf))
    assert "_raw.parquet" not in plan(jobs.raw_category_domains(spark, sf))
