"""Jobs that must store their tables write them under the checkpoint folder and return them."""

import logging

import pytest
from pyspark.sql import Observation

from gapstar import jobs
from gapstar.plans import enrolment as en
from gapstar.plans import indicator as ind
from gapstar.session import local_path

# Job, and the tables it must write.
WRITING_JOBS = [
    ("company_wide", ["gender_gap_wide"]),
    ("company_dimensions", ["regione", "ateco", "anno"]),
    ("company_entities", ["aziende"]),
    ("company_fact", ["report_dnf"]),
    ("filings_invalid_metrics", ["invalid_metrics"]),
    ("enrolment_years", ["anno"]),
    ("enrolment_fields", ["facolta"]),
    ("enrolment_fact", ["analisi"]),
    ("enrolment_fact_long", ["analisi"]),
    ("enrolment_bad_years", ["bad_years"]),
    ("indicator_dimensions", ["tipo_misura", "metodo_aggr"]),
    ("indicator_fact", ["observation"]),
    ("indicator_fact_legacy", ["observation"]),
    ("indicator_key_check", ["rejected_keys"]),
]


@pytest.mark.parametrize("name, tables", WRITING_JOBS)
def test_job_returns_what_it_wrote(spark, sf, name, tables):
    stored = getattr(jobs, name)(spark, sf)
    files = [local_path(f) for f in stored.inputFiles()]
    ckpt = local_path(spark.sparkContext.getCheckpointDir())
    assert files and all(f.startswith(ckpt) for f in files), files[:3]
    assert {f.rstrip("/").split("/")[-2] for f in files} <= set(tables)
    planned = getattr(jobs, f"{name}_plan")(spark, sf)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, planned.collect()))


def test_unresolved_keys_are_warned(spark, caplog):
    """A fact whose year the dimension lacks is kept, and counted in a warning."""
    raw = spark.createDataFrame(
        [("2018/2019", "TOTALE ATENEI", "Arts", "F", 5, "a.csv", 2)],
        "ANNO string, AteneoNOME string, DESC_FoET2013 string, Sesso string, ISC long, src_file string, src_line long",
    )
    years = spark.createDataFrame([(1, 2019)], "id_anno long, valore long")
    orphans = Observation("orphans_test")
    rows = en.enrolment_fact(raw, years, years=years, orphans=orphans).collect()
    with caplog.at_level(logging.WARNING):
        assert en.warn_orphans(orphans, "analisi") == 1
    assert rows[0].cod_anno is None and "1 facts" in caplog.text

    series = spark.createDataFrame(
        [("A,B,C,D,XX", "1.0 ", "2.0 b", "f.tsv", 2)],
        "freq_wstatus_age_unit_geo string, y2009 string, y2010 string, src_file string, src_line long",
    )
    orphans = Observation("year_orphans_test")
    ind.indicator_fact(series, years.where("valore = 2009"), orphans=orphans).collect()
    caplog.clear()
    with caplog.at_level(logging.WARNING):
        assert ind.warn_unresolved_years(orphans) == 2
    assert "2 facts" in caplog.text
