"""Publishing reports as JSON files that a web page can load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gapstar.operators.columns import q
from gapstar.sources.tables import complete_parts, read_written, write_table


def publish_reports(spark: SparkSession, reports: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write every report to the folder ``out`` and return ``report, location, row_count``.

    A report is a folder of UTF-8 files with one JSON object per row, in the order of its columns; nulls are
    written.  Each publication gets its own folder below ``out``, and its list of reports is written last.
    :func:`published_reports` reads the newest complete list, so a new publication replaces the one before all at
    once; if a report fails, the run fails and the one before stays.
    """
    number, _ = complete_parts(spark, out, "publication", "reports")
    folder = f"{out.rstrip('/')}/publication-{number + 1}"
    rows = []
    for name, report in reports.items():
        location = f"{folder}/{name}"
        report.orderBy(*[q(c) for c in report.columns]).write.json(location, ignoreNullFields=False)
        rows.append((name, location, spark.read.schema(report.schema).json(location, mode="FAILFAST").count()))
    listed = spark.createDataFrame(rows, "report string, location string, row_count bigint")
    write_table(listed.coalesce(1), folder, "reports")
    return published_reports(spark, out)


def published_reports(spark: SparkSession, out: str) -> DataFrame:
    """The list of reports of the newest complete publication in ``out``."""
    _, publications = complete_parts(spark, out, "publication", "reports")
    if not publications:
        raise ValueError(f"no complete publication at {out}")
    return read_written(spark, publications[-1], "reports")
