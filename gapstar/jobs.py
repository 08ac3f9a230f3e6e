"""Every job of the library as a function of (SparkSession, tables folder).

``base`` is a folder holding the landed tables as ``<name>.parquet``
(``filings_raw``, ``excluded_names``, ``enrolment_raw``, ``indicator_raw``,
``year_dim``).  Jobs that write tables or files put them in a new folder under
the shared checkpoint folder (``spark.checkpoint.dir``) and return what they
wrote, read back.  Each function returns a DataFrame; nothing is collected to
the driver apart from small summaries such as row counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapstar.plans import company as co
from gapstar.plans import company_years as cy
from gapstar.plans import enrolment as en
from gapstar.plans import exports as ex
from gapstar.plans import indicator as ind
from gapstar.plans import pay_ratio as pay
from gapstar.plans import profiles as pf
from gapstar.plans import publication as pub
from gapstar.plans import registry as reg
from gapstar.plans import reports as rp
from gapstar.plans import warehouse as wh
from gapstar.plans import yearly_reports as yr
from gapstar.session import scratch_path
from gapstar.sources.tables import RAW_TABLES, read_table, read_written, write_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def _raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in RAW_TABLES}


def _store(spark: SparkSession, purpose: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table, in order, to a new folder under the shared checkpoint folder; read them back.

    Reading back cuts the lineage: whatever uses the result starts from the
    stored files, not from the raw tables.
    """
    out = scratch_path(spark, purpose)
    for name, df in tables.items():
        write_table(df, out, name)
    return {name: read_written(spark, out, name) for name in tables}


def _folder(spark: SparkSession, purpose: str, output: str | None) -> str:
    """The folder of one warehouse run; it is logged.

    Runs with the same ``output`` replace each other: ``warehouse.current_table(spark, f"{output}/{purpose}", name)``
    reads a table of the newest complete one.
    """
    folder = wh.next_run(spark, f"{output.rstrip('/')}/{purpose}") if output else scratch_path(spark, purpose)
    log.info("%s: tables are in %s", purpose, folder)
    return folder


# --- company star -------------------------------------------------------------

def company_profile(spark: SparkSession, base: str) -> DataFrame:
    return pf.company_profile(*_t(spark, base, "filings_raw"))


def company_wide_plan(spark: SparkSession, base: str) -> DataFrame:
    return co.company_wide(*_t(spark, base, "filings_raw", "excluded_names"))


def company_wide(spark: SparkSession, base: str) -> DataFrame:
    """Write the wide table ``gender_gap_wide`` and return it."""
    return _store(spark, "company_wide", gender_gap_wide=company_wide_plan(spark, base))["gender_gap_wide"]


def company_dimensions_plan(spark: SparkSession, base: str) -> DataFrame:
    return co.company_dimensions(*_t(spark, base, "filings_raw"))


def company_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Write ``regione``, ``ateco`` and ``anno`` and return them stacked."""
    (raw,) = _t(spark, base, "filings_raw")
    stored = _store(spark, "company_dimensions", regione=co.region_dimension(raw), ateco=co.sector_dimension(raw),
                    anno=co.year_seed(spark))
    return co.dimensions_table(stored["regione"], stored["ateco"], stored["anno"])


def company_entities_plan(spark: SparkSession, base: str) -> DataFrame:
    return co.company_entities(*_t(spark, base, "filings_raw", "excluded_names"))


def company_entities(spark: SparkSession, base: str) -> DataFrame:
    """Write the company table ``aziende`` and return it."""
    return _store(spark, "company_entities", aziende=company_entities_plan(spark, base))["aziende"]


def company_fact_plan(spark: SparkSession, base: str) -> DataFrame:
    return co.company_fact(*_t(spark, base, "filings_raw", "excluded_names", "year_dim"))


def company_fact(spark: SparkSession, base: str) -> DataFrame:
    """Write the company fact ``report_dnf`` and return it."""
    return _store(spark, "company_fact", report_dnf=company_fact_plan(spark, base))["report_dnf"]


def company_warehouse(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    filings, excluded, years = _t(spark, base, "filings_raw", "excluded_names", "year_dim")
    return wh.company_warehouse(spark, filings, excluded, years, _folder(spark, "company_warehouse", output))


def company_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return co.company_name_conflicts(*_t(spark, base, "filings_raw", "excluded_names"))


def company_fact_quality(spark: SparkSession, base: str) -> DataFrame:
    return co.company_fact_quality(*_t(spark, base, "filings_raw", "excluded_names"))


def filings_invalid_metrics_plan(spark: SparkSession, base: str) -> DataFrame:
    return co.filings_invalid_metrics(*_t(spark, base, "filings_raw"))


def filings_invalid_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantined metric cells and return them."""
    stored = _store(spark, "filings_invalid_metrics", invalid_metrics=filings_invalid_metrics_plan(spark, base))
    return stored["invalid_metrics"]


def _current_filings(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned filings of all reporting years, and the current ones as stored."""
    cleaned = cy.cleaned_filings(*_t(spark, base, "filings_yearly_raw", "excluded_names"))
    return cleaned, _store(spark, "current_filings", current=cy.current_filings(cleaned))["current"]


def company_star_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Write ``anno``, ``aziende``, the facts of all reporting years and the filings set aside; return the facts."""
    cleaned, current = _current_filings(spark, base)
    years = _store(spark, "company_star_by_year", anno=cy.filing_years(current, *_t(spark, base, "year_dim")))["anno"]
    stored = _store(spark, "company_star_by_year", aziende=cy.companies(current), report_dnf=cy.yearly_facts(current, years),
                    set_aside=cy.set_aside(cleaned))
    return stored["report_dnf"]


def company_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the periods in which each company kept its sector and region, and return them."""
    _, current = _current_filings(spark, base)
    return _store(spark, "company_history", history=cy.company_history(current))["history"]


def report_company_change(spark: SparkSession, base: str) -> DataFrame:
    return yr.company_change(company_star_by_year(spark, base))


def report_sector_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return yr.sector_benchmark(company_star_by_year(spark, base))


def report_women_by_stage(spark: SparkSession, base: str) -> DataFrame:
    return yr.women_by_stage(*_t(spark, base, "enrolment_raw"), _current_filings(spark, base)[1])


def company_registry(spark: SparkSession, base: str) -> DataFrame:
    """Write the registry of company names in both filing tables and return it."""
    registry = reg.company_registry(*_t(spark, base, "excluded_names", "filings_raw", "filings_yearly_raw"))
    return _store(spark, "company_registry", registry=registry)["registry"]


def pay_ratio_estimates(spark: SparkSession, base: str) -> DataFrame:
    """Write the estimated pay ratios, log how far they miss the reported ones, and return them."""
    estimates = _store(spark, "pay_ratio_estimates", estimates=pay.pay_ratio_estimates(_current_filings(spark, base)[1]))["estimates"]
    log.info("pay_ratio_estimates: %s", pay.estimate_error(estimates).first().asDict())
    return estimates


def _company_star(spark: SparkSession, base: str, *metrics: str) -> tuple[DataFrame, DataFrame]:
    raw, excluded = _t(spark, base, "filings_raw", "excluded_names")
    sectors, regions = co.sector_dimension(raw), co.region_dimension(raw)
    entities = co.company_entities(raw, excluded, sectors, regions)
    # Reports read the facts without their report keys, which they never use.
    return co.fact_cells(raw, excluded, entities, metrics=metrics), rp.named_companies(entities, sectors, regions)


def report_headcount_by_sector(spark: SparkSession, base: str) -> DataFrame:
    return rp.report_headcount_by_sector(*_company_star(spark, base, rp.WOMEN, rp.MEN))


def report_board_share(spark: SparkSession, base: str) -> DataFrame:
    return rp.report_board_share(*_company_star(spark, base, rp.BOARD))


def report_manager_share(spark: SparkSession, base: str) -> DataFrame:
    return rp.report_manager_share(*_company_star(spark, base, rp.MANAGERS))


def report_pay_disclosure(spark: SparkSession, base: str) -> DataFrame:
    return rp.report_pay_disclosure(*_company_star(spark, base, rp.PAY))


def report_region_average(spark: SparkSession, base: str) -> DataFrame:
    return rp.report_region_average(*_company_star(spark, base, rp.BOARD, rp.MANAGERS))


def report_leadership_gap(spark: SparkSession, base: str) -> DataFrame:
    return rp.report_leadership_gap(*_company_star(spark, base, rp.BOARD, rp.MANAGERS))


# --- enrolment star -----------------------------------------------------------

def enrolment_years_plan(spark: SparkSession, base: str) -> DataFrame:
    return en.enrolment_years(*_t(spark, base, "enrolment_raw", "year_dim"))


def enrolment_years(spark: SparkSession, base: str) -> DataFrame:
    """Write the extended year dimension ``anno`` and return it."""
    return _store(spark, "enrolment_years", anno=enrolment_years_plan(spark, base))["anno"]


def enrolment_fields_plan(spark: SparkSession, base: str) -> DataFrame:
    return en.enrolment_fields(*_t(spark, base, "enrolment_raw"))


def enrolment_fields(spark: SparkSession, base: str) -> DataFrame:
    """Write the field-of-study dimension ``facolta`` and return it."""
    return _store(spark, "enrolment_fields", facolta=enrolment_fields_plan(spark, base))["facolta"]


def enrolment_fact_plan(spark: SparkSession, base: str, orphans: Observation | None = None) -> DataFrame:
    raw, year_dim = _t(spark, base, "enrolment_raw", "year_dim")
    return en.enrolment_fact(raw, year_dim, orphans=orphans)


def enrolment_fact(spark: SparkSession, base: str) -> DataFrame:
    """Write the summed fact ``analisi``, warn about facts whose keys did not resolve, return it."""
    orphans = Observation("enrolment_orphans")
    stored = _store(spark, "enrolment_fact", analisi=enrolment_fact_plan(spark, base, orphans))
    en.warn_orphans(orphans, "analisi")
    return stored["analisi"]


def enrolment_fact_long_plan(spark: SparkSession, base: str) -> DataFrame:
    return en.enrolment_fact_long(*_t(spark, base, "enrolment_raw", "year_dim"))


def enrolment_fact_long(spark: SparkSession, base: str) -> DataFrame:
    """Write the one-fact-per-row ``analisi`` table and return it."""
    return _store(spark, "enrolment_fact_long", analisi=enrolment_fact_long_plan(spark, base))["analisi"]


def enrolment_warehouse(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    raw, years = _t(spark, base, "enrolment_raw", "year_dim")
    return wh.enrolment_warehouse(spark, raw, years, _folder(spark, "enrolment_warehouse", output))


def enrolment_by_university(spark: SparkSession, base: str) -> DataFrame:
    return en.enrolment_by_university(*_t(spark, base, "enrolment_raw"))


def enrolment_bad_years_plan(spark: SparkSession, base: str) -> DataFrame:
    return en.enrolment_bad_years(*_t(spark, base, "enrolment_raw"))


def enrolment_bad_years(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantined rows with unreadable academic years and return them."""
    return _store(spark, "enrolment_bad_years", bad_years=enrolment_bad_years_plan(spark, base))["bad_years"]


def enrolment_sex_labels(spark: SparkSession, base: str) -> DataFrame:
    return en.enrolment_sex_labels(*_t(spark, base, "enrolment_raw"))


def report_enrolment_by_field(spark: SparkSession, base: str) -> DataFrame:
    raw, year_dim = _t(spark, base, "enrolment_raw", "year_dim")
    years, fields = en.enrolment_years(raw, year_dim), en.enrolment_fields(raw)
    fact = en.enrolment_fact(raw, year_dim, years, fields)
    return en.report_enrolment_by_field(fact, fields, years)


def report_enrolment_share_by_field(spark: SparkSession, base: str) -> DataFrame:
    raw, year_dim = _t(spark, base, "enrolment_raw", "year_dim")
    years, fields = en.enrolment_years(raw, year_dim), en.enrolment_fields(raw)
    fact = en.enrolment_fact(raw, year_dim, years, fields)
    return en.report_enrolment_share_by_field(fact, fields, years)


def enrolment_totals_check(spark: SparkSession, base: str) -> DataFrame:
    return en.enrolment_totals_check(*_t(spark, base, "enrolment_raw"))


def enrolment_profile(spark: SparkSession, base: str) -> DataFrame:
    return pf.enrolment_profile(*_t(spark, base, "enrolment_raw"))


def sequential_key(spark: SparkSession, base: str) -> DataFrame:
    return en.sequential_row_key(*_t(spark, base, "enrolment_raw"))


# --- indicator star -----------------------------------------------------------

def indicator_clean(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_clean(*_t(spark, base, "indicator_raw"))


def indicator_dimensions_plan(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_dimensions(*_t(spark, base, "indicator_raw"))


def indicator_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Write ``tipo_misura`` and ``metodo_aggr`` and return them stacked."""
    (raw,) = _t(spark, base, "indicator_raw")
    stored = _store(spark, "indicator_dimensions", tipo_misura=ind.measure_dimension(raw),
                    metodo_aggr=ind.method_dimension(raw))
    return ind.dimensions_table(stored["tipo_misura"], stored["metodo_aggr"])


def indicator_long(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_long(*_t(spark, base, "indicator_raw"))


def indicator_fact_plan(spark: SparkSession, base: str, orphans: Observation | None = None) -> DataFrame:
    raw, year_dim = _t(spark, base, "indicator_raw", "year_dim")
    return ind.indicator_fact(raw, year_dim, orphans=orphans)


def indicator_fact(spark: SparkSession, base: str) -> DataFrame:
    """Write the observation fact, report how many year keys did not resolve, and return it."""
    orphans = Observation("indicator_orphans")
    stored = _store(spark, "indicator_fact", observation=indicator_fact_plan(spark, base, orphans))
    ind.warn_unresolved_years(orphans)
    return stored["observation"]


def indicator_fact_legacy_plan(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_fact_legacy(*_t(spark, base, "indicator_raw", "year_dim"))


def indicator_fact_legacy(spark: SparkSession, base: str) -> DataFrame:
    """Write the observation fact the original way (values with other flags lost) and return it."""
    return _store(spark, "indicator_fact_legacy", observation=indicator_fact_legacy_plan(spark, base))["observation"]


def indicator_warehouse(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    raw, years = _t(spark, base, "indicator_raw", "year_dim")
    return wh.indicator_warehouse(spark, raw, years, _folder(spark, "indicator_warehouse", output))


def indicator_latest_release(spark: SparkSession, base: str) -> DataFrame:
    """Merge all earlier releases, then the newest, into one stored table of current series."""
    (raw,) = _t(spark, base, "indicator_raw")
    table = scratch_path(spark, "indicator_latest_release")
    newest = raw.agg(F.max("released_at")).first()[0]
    ind.upsert_latest_release(spark, raw.where(F.col("released_at") < newest), table)
    return ind.upsert_latest_release(spark, raw.where(F.col("released_at") >= newest), table)


def report_gap_ranking(spark: SparkSession, base: str) -> DataFrame:
    return ind.report_gap_ranking(*_t(spark, base, "indicator_raw"))


def report_gap_forecast(spark: SparkSession, base: str) -> DataFrame:
    return ind.report_gap_forecast(*_t(spark, base, "indicator_raw"))


def indicator_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Write the history of published values and return it."""
    history = ind.indicator_revisions(*_t(spark, base, "indicator_raw"))
    return _store(spark, "indicator_revisions", revisions=history)["revisions"]


def indicator_orphan_years(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_orphan_years(*_t(spark, base, "indicator_raw", "year_dim"))


def indicator_flag_summary(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_flag_summary(*_t(spark, base, "indicator_raw"))


def indicator_legacy_loss(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_legacy_loss(*_t(spark, base, "indicator_raw"))


def indicator_key_check_plan(spark: SparkSession, base: str) -> DataFrame:
    return ind.indicator_key_check(*_t(spark, base, "indicator_raw"))


def indicator_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected series keys and return them."""
    return _store(spark, "indicator_key_check", rejected_keys=indicator_key_check_plan(spark, base))["rejected_keys"]


def report_gap_by_year(spark: SparkSession, base: str) -> DataFrame:
    return ind.report_gap_by_year(*_t(spark, base, "indicator_raw"))


def indicator_profile(spark: SparkSession, base: str) -> DataFrame:
    return pf.indicator_profile(*_t(spark, base, "indicator_raw"))


# --- raw-table statistics -----------------------------------------------------

def raw_null_counts(spark: SparkSession, base: str) -> DataFrame:
    return pf.raw_null_counts(_raw_tables(spark, base))


def raw_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return pf.raw_distinct_counts(_raw_tables(spark, base))


def raw_category_domains(spark: SparkSession, base: str) -> DataFrame:
    return pf.raw_category_domains(_raw_tables(spark, base))


def raw_numeric_ranges(spark: SparkSession, base: str) -> DataFrame:
    return pf.raw_numeric_ranges(_raw_tables(spark, base))


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return pf.approx_distinct_counts(_raw_tables(spark, base))


def raw_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return pf.raw_duplicate_rows(_raw_tables(spark, base))


# --- exports ------------------------------------------------------------------

def filings_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    (raw,) = _t(spark, base, "filings_raw")
    return ex.filings_csv_roundtrip(spark, raw, scratch_path(spark, "filings_csv"))


def enrolment_latin1_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    (raw,) = _t(spark, base, "enrolment_raw")
    return ex.enrolment_latin1_roundtrip(spark, raw, scratch_path(spark, "enrolment_latin1"))


def indicator_tsv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    (raw,) = _t(spark, base, "indicator_raw")
    return ex.indicator_tsv_roundtrip(spark, raw, scratch_path(spark, "indicator_tsv"))


def filings_dirty_read(spark: SparkSession, base: str) -> DataFrame:
    """Write the rows that could be read, log how many lines were skipped, and return the rows."""
    (raw,) = _t(spark, base, "filings_raw")
    skipped = Observation("skipped_lines")
    rows = ex.filings_dirty_read(spark, raw, scratch_path(spark, "filings_dirty"), skipped)
    stored = _store(spark, "filings_dirty_read", filings=rows)["filings"]
    log.warning("filings_dirty_read: skipped %d lines with too many fields", skipped.get.get("skipped_lines", 0))
    return stored


def star_csv_sink(spark: SparkSession, base: str) -> DataFrame:
    entities = co.company_entities(*_t(spark, base, "filings_raw", "excluded_names"))
    return ex.star_csv_sink(spark, entities, scratch_path(spark, "star_csv"))


def csv_source_order(spark: SparkSession, base: str) -> DataFrame:
    (raw,) = _t(spark, base, "enrolment_raw")
    return ex.csv_source_order(spark, raw, scratch_path(spark, "csv_source_order"))


# --- all stars ----------------------------------------------------------------

def shared_year_dimension(spark: SparkSession, base: str) -> DataFrame:
    enrolment, series, year_dim = _t(spark, base, "enrolment_raw", "indicator_raw", "year_dim")
    table = scratch_path(spark, "shared_year_dimension")
    return wh.store_shared_years(spark, enrolment, series, table, seed=year_dim)


def build_warehouse(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    filings, excluded, enrolment, series, years = _t(
        spark, base, "filings_raw", "excluded_names", "enrolment_raw", "indicator_raw", "year_dim"
    )
    return wh.build_warehouse(spark, filings, excluded, enrolment, series, years,
                              _folder(spark, "build_warehouse", output))


def warehouse_export(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Build all stars and export their tables as named text files to ``output``; returns the list of files."""
    tables = scratch_path(spark, "warehouse_export")
    wh.build_warehouse(spark, *_t(spark, base, "filings_raw", "excluded_names", "enrolment_raw", "indicator_raw", "year_dim"), tables)
    return ex.export_warehouse(spark, tables, output or scratch_path(spark, "warehouse_export"))


def publish_reports(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish the reports of all stars as JSON to ``output``; returns the list of reports."""
    facts, companies = _company_star(spark, base, rp.WOMEN, rp.MEN, rp.BOARD, rp.MANAGERS, rp.PAY)
    star = _store(spark, "publish_reports", facts=facts, companies=companies)
    company_reports = (rp.report_headcount_by_sector, rp.report_board_share, rp.report_manager_share,
                       rp.report_pay_disclosure, rp.report_region_average, rp.report_leadership_gap)
    reports = {report.__name__: report(star["facts"], star["companies"]) for report in company_reports}
    reports["report_enrolment_by_field"] = report_enrolment_by_field(spark, base)
    reports["report_gap_ranking"] = report_gap_ranking(spark, base)
    return pub.publish_reports(spark, reports, output or scratch_path(spark, "publish_reports"))
