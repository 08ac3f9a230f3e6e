import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from gapstar.plans import enrolment as en
from gapstar.sources.tables import read_table
from oracle import assert_same, data_dir


@pytest.fixture(scope="module")
def raw(spark, sf):
    return read_table(spark, sf, "enrolment_raw")


@pytest.fixture(scope="module")
def year_dim(spark, sf):
    return read_table(spark, sf, "year_dim")


def test_years(raw, year_dim, sf):
    assert_same(en.enrolment_years(raw, year_dim), en.ENROLMENT_YEARS_SQL, sf)


def test_years_rerun_adds_nothing(spark, raw, year_dim):
    once = en.enrolment_years(raw, year_dim)
    twice = en.enrolment_years(raw, spark.createDataFrame(once.collect(), once.schema))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_fields(raw, sf):
    assert_same(en.enrolment_fields(raw), en.ENROLMENT_FIELDS_SQL, sf)


def test_fact(raw, year_dim, sf):
    assert_same(en.enrolment_fact(raw, year_dim), en.ENROLMENT_FACT_SQL, sf)


def test_share_by_field(raw, year_dim, sf):
    years, fields = en.enrolment_years(raw, year_dim), en.enrolment_fields(raw)
    fact = en.enrolment_fact(raw, year_dim, years, fields)
    assert_same(en.report_enrolment_share_by_field(fact, fields, years), en.REPORT_ENROLMENT_SHARE_BY_FIELD_SQL, sf)


def test_share_by_field_hand_rows(spark):
    """Share is women over women and men; a group with no men or women gets a null share."""
    fact = spark.createDataFrame([(1, 30, 10, 1, 5), (2, 0, 0, 2, 5), (3, 0, 4, 1, 6)],
                                 "id_analisi long, num_iscritti_m long, num_iscritti_f long, cod_facolta long, cod_anno long")
    fields = spark.createDataFrame([(1, "Arts"), (2, "Law")], "id_facolta long, nome string")
    years = spark.createDataFrame([(5, 2018), (6, 2020)], "id_anno long, valore long")
    got = sorted(tuple(r) for r in en.report_enrolment_share_by_field(fact, fields, years).collect())
    assert got == [("Arts", 2018, 10, 30, 0.25), ("Arts", 2020, 4, 0, 1.0), ("Law", 2018, 0, 0, None)]


def test_fact_long(raw, year_dim, sf):
    assert_same(en.enrolment_fact_long(raw, year_dim), en.ENROLMENT_FACT_LONG_SQL, sf)


def test_by_university(raw, sf):
    assert_same(en.enrolment_by_university(raw), en.ENROLMENT_BY_UNIVERSITY_SQL, sf)


def test_bad_years(raw, sf):
    assert_same(en.enrolment_bad_years(raw), en.ENROLMENT_BAD_YEARS_SQL, sf)


def test_sex_labels(raw, sf):
    assert_same(en.enrolment_sex_labels(raw), en.ENROLMENT_SEX_LABELS_SQL, sf)


def test_report_by_field(raw, year_dim, sf):
    years = en.enrolment_years(raw, year_dim)
    fields = en.enrolment_fields(raw)
    fact = en.enrolment_fact(raw, year_dim, years, fields)
    assert_same(en.report_enrolment_by_field(fact, fields, years), en.REPORT_ENROLMENT_BY_FIELD_SQL, sf)


def test_sequential_row_key(raw, sf):
    out = en.sequential_row_key(raw)
    keys = [r[0] for r in out.select("row_key").orderBy("row_key").collect()]
    assert keys == list(range(1, raw.count() + 1))
    # Keys follow source order; copies may swap, so compare lineage only.
    assert_same(out.select("row_key", "src_file", "src_line"),
                "SELECT row_number() OVER (ORDER BY src_file, src_line) AS row_key, src_file, src_line FROM enrolment_raw", sf)


def test_bad_national_year_fails(spark):
    rows = [("2020/2021", "00000", "TOTALE ATENEI", "Law", "M", 10, "a.csv", 2, None),
            ("n.d.", "00000", "TOTALE ATENEI", "Law", "F", 5, "a.csv", 3, None)]
    raw = spark.createDataFrame(rows, "ANNO string, AteneoCOD string, AteneoNOME string, DESC_FoET2013 string, "
                                      "Sesso string, ISC long, src_file string, src_line long, loaded_at timestamp_ntz")
    years = spark.createDataFrame([(1, 2019)], "id_anno long, valore long")
    with pytest.raises(Exception):
        en.enrolment_fact(raw, years).collect()
