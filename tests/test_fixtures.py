"""Hand-written rows with known answers, covering nulls, padding, case and copies."""

import tempfile

import pytest
from gapstar.operators.profile import profile_columns
from gapstar.plans import enrolment as en

ENROL = ("ANNO string, AteneoCOD string, AteneoNOME string, DESC_FoET2013 string, Sesso string, ISC long, "
         "src_file string, src_line long, loaded_at timestamp_ntz")

# Made-up extract rows: a repeated total, a non-total row and a university name with an accent.
ROWS = [
    ("2020/2021", "00000", "TOTALE ATENEI", "Law", "M", 10, "a.csv", 2, None),
    ("2020/2021", "00000", "TOTALE ATENEI", "Law", "M", 5, "a.csv", 3, None),
    ("2020/2021", "00000", "TOTALE ATENEI", "Law", "F", 20, "a.csv", 4, None),
    ("2019/2020", "00000", "TOTALE ATENEI", "Arts", "F", 7, "a.csv", 5, None),
    ("2018/2019", "00000", "TOTALE ATENEI", "Law", "M", 3, "a.csv", 6, None),
    ("2017/2018", "12345", "Università X", "Maths", "F", 99, "a.csv", 7, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, ENROL)


@pytest.fixture(scope="module")
def seed(spark):
    return spark.createDataFrame([(1, 2019)], "id_anno long, valore long")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_years_extend_seed(raw, seed):
    assert rows(en.enrolment_years(raw, seed)) == [(1, 2019), (2, 2018), (3, 2020)]


def test_fields(raw):
    assert rows(en.enrolment_fields(raw)) == [(1, "Arts"), (2, "Law")]


def test_fact(raw, seed):
    assert rows(en.enrolment_fact(raw, seed)) == [(1, 3, 0, 2, 2), (2, 0, 7, 1, 1), (3, 15, 20, 2, 3)]


def test_fact_long(raw, seed):
    assert rows(en.enrolment_fact_long(raw, seed)) == [
        (1, 10, 2, 3), (2, 5, 2, 3), (3, 20, 2, 3), (4, 7, 1, 1), (5, 3, 2, 2)]


def test_fact_variants(spark, seed):
    more = ROWS + [
        ("2020/2021", "00000", "TOTALE ATENEI", "Law", " m", 1, "a.csv", 8, None),
        ("2020/2021", "00000", "TOTALE ATENEI", None, "F", 50, "a.csv", 9, None),
        ("2020/2021", "00000", "TOTALE ATENEI", "Law", None, 50, "a.csv", 10, None),
        ("2021/2022", "00000", "TOTALE ATENEI", "Law", "X", 4, "a.csv", 11, None),
        ("2020/2021", "00000", "TOTALE ATENEI ", "Law", "M", 1000, "a.csv", 12, None),
    ]
    got = rows(en.enrolment_fact(spark.createDataFrame(more, ENROL), seed))
    # ' m' adds to M; a null field or sex drops the row; 'X' keeps its group at 0 and 0;
    # a padded total label is not a national total.  Fields: Arts 1, Law 2, null 3;
    # years: 2019 1 (stored), then 2018 2, 2020 3, 2021 4.
    assert got == [(1, 3, 0, 2, 2), (2, 0, 7, 1, 1), (3, 16, 20, 2, 3), (4, 0, 0, 2, 4)]
