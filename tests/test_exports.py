import tempfile

import pytest

from gapstar.operators.columns import resolve_aliases
from gapstar.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, sf):
    return {t: read_table(spark, sf, t) for t in ("filings_raw", "enrolment_raw", "indicator_raw", "excluded_names")}


def fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_aliases_that_differ_only_in_case(spark):
    rows = spark.createDataFrame([("M", "x", 1)], "a string, b string, c long").toDF("Sesso", "sesso", "n")
    assert resolve_aliases(rows, {"sex": ["sesso", "Sesso"]}, keep=["n"]).collect() == [("x", 1)]
