"""Building the stars' facts straight from files as delivered, with the sources' own column headers."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gapstar.operators.columns import MissingColumnError
from gapstar.plans import company as co
from gapstar.plans import indicator as ind
from gapstar.plans.warehouse import indicator_tables
from gapstar.sources.delimited import LATIN1
from gapstar.sources.delivered import read_delivered
from gapstar.sources.tables import read_written, write_table

#: Headers of company filings: percentages end in "(%)".
FILING_HEADERS = {re.sub("pct$", "(%)", column): column for column in co.SOURCE_COLUMNS}

_OUTER = " \t\n\x0b\f\r"


def delivered_filings(spark: SparkSession, path: str, headers: Mapping[str, str] = FILING_HEADERS) -> DataFrame:
    """Company filings from ``;``-separated files at or below ``path``, under their standard column names.

    ``headers`` maps the source's headers to standard names; a header counts without double quotes and outer
    white space, others are left out.  A file that lacks the name, sector, region or a metric fails the job.
    """
    def standard(header: list[str]) -> list[str | None]:
        return [headers.get(field.replace('"', "").strip(_OUTER)) for field in header]

    return read_delivered(spark, path, standard, columns=[c for c in co.SOURCE_COLUMNS if c != "Note"])


def delivered_series(spark: SparkSession, path: str) -> DataFrame:
    """Indicator series from tab-separated Latin-1 files at or below ``path``.

    Headers lose outer white space.  The first column is the packed key; its header names the five codes,
    followed by ``\\TIME_PERIOD``.  Columns named by four digits are years; others are left out.  A file with another
    key or without a year fails the job.
    """
    def standard(header: list[str]) -> list[str | None]:
        key, *rest = [field.strip(_OUTER) for field in header]
        years = [f"y{field}" if re.fullmatch("[0-9]{4}", field) else None for field in rest]
        if key.removesuffix("\\TIME_PERIOD") != ",".join(ind.CODES):
            raise MissingColumnError(f"the first column is {key!r} instead of the packed key")
        if not any(years):
            raise MissingColumnError("no column is named by a year")
        return [ind.KEY, *years]

    series = read_delivered(spark, path, standard, sep="\t", encoding=LATIN1, multi_line=False)
    years = sorted(c for c in series.columns if re.fullmatch("y[0-9]{4}", c))
    return series.select(ind.KEY, *years, "src_file", "src_line")


def company_fact_from_files(spark: SparkSession, path: str, excluded: DataFrame, year_dim: DataFrame, out: str,
                            headers: Mapping[str, str] = FILING_HEADERS) -> DataFrame:
    """Write ``report_dnf`` under ``out`` from the filing files at ``path`` and return it."""
    filings = delivered_filings(spark, path, headers)
    write_table(co.company_fact(filings, excluded, year_dim), out, "report_dnf")
    return read_written(spark, out, "report_dnf")


def observations_from_files(spark: SparkSession, path: str, year_dim: DataFrame, out: str) -> DataFrame:
    """Write ``tipo_misura``, ``metodo_aggr`` and ``observation`` under ``out`` from the series files; return the last.

    Facts whose year ``year_dim`` lacks are counted in a warning.
    """
    indicator_tables(spark, delivered_series(spark, path), year_dim, out)
    return read_written(spark, out, "observation")
