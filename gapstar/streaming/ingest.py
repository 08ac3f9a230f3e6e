"""Ingesting delivered files into the raw tables as streams.

Deliveries land as delimited files in a folder.  Each ingest job checks the
delivered header before it starts, reads the files as a stream with a
declared schema (``enforceSchema`` off, so a later file with another header
fails its batch before anything is written), and appends every row, values
unchanged, to a Parquet raw table.  Progress is checkpointed, so a restart
neither loses nor repeats a file's rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gapstar.operators.columns import MissingColumnError, q
from gapstar.plans.company import METRICS, NAME, REGION, SECTOR, SOURCE_COLUMNS
from gapstar.plans.enrolment import ENROLMENT_ROLES
from gapstar.plans.indicator import KEY
from gapstar.streaming.common import append_to_table, file_limit

# Options of the delivered files: separator, encoding and whether a record may
# span lines (remarks may hold line breaks).
FILINGS_FORMAT = {"sep": ";", "encoding": "UTF-8", "multiLine": "true"}
ENROLMENT_FORMAT = {"sep": ";", "encoding": "ISO-8859-1", "multiLine": "false"}
INDICATOR_FORMAT = {"sep": "\t", "encoding": "ISO-8859-1", "multiLine": "false"}

FILINGS_REQUIRED = [NAME, SECTOR, REGION, *METRICS]

# Delimited-text conventions of a delivery: ``"`` quotes with doubled quotes
# inside, an unquoted empty field is null and ``""`` the empty string, padding
# is data, and times carry microseconds.
DELIVERY_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
    "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_COMMON = DELIVERY_OPTIONS


def exact_names(spark: SparkSession) -> SparkSession:
    """A session of the same application that tells column names apart by case, as the deliveries do."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact


def delivered_header(spark: SparkSession, folder: str, fmt: Mapping[str, str]) -> list[str]:
    """Column names of the delivered files, read from a header (no data is scanned)."""
    return spark.read.options(**_COMMON, **fmt).csv(folder).columns


def _stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: Mapping[str, str],
            max_files: int | None) -> DataFrame:
    return (
        spark.readStream.schema(schema).options(**_COMMON, **fmt)
        .option("enforceSchema", "false").options(**file_limit(max_files))
        .csv(folder)
    )


def _schema(names: Sequence[str], types: Mapping[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])


LINEAGE_TYPES = {"src_line": T.LongType(), "received_at": T.TimestampNTZType(),
                 "loaded_at": T.TimestampNTZType(), "released_at": T.TimestampNTZType()}


def filings_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append delivered filing files to the raw filings table; returns the table."""
    exact = exact_names(spark)
    header = delivered_header(exact, landing, FILINGS_FORMAT)
    missing = [c for c in FILINGS_REQUIRED if c not in header]
    if missing:
        raise MissingColumnError(f"delivered filings lack {missing}")
    schema = _schema(header, LINEAGE_TYPES)
    rows = _stream(exact, landing, schema, FILINGS_FORMAT, max_files)
    keep = [c for c in [*SOURCE_COLUMNS, "src_file", "src_line", "received_at"] if c in header]
    append_to_table(rows.select(*[q(c) for c in keep]), table, checkpoint)
    return spark.read.parquet(table)


def resolve_roles(header: Sequence[str], roles: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """The delivered column of each role: the first candidate present (exact, case-sensitive)."""
    picked = {}
    for role, candidates in roles.items():
        found = next((c for c in candidates if c in header), None)
        if found is None:
            raise MissingColumnError(f"no column for {role!r}; looked for {list(candidates)}")
        picked[role] = found
    return picked


def enrolment_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Append delivered enrolment extracts under standard role names; returns the table."""
    exact = exact_names(spark)
    header = delivered_header(exact, landing, ENROLMENT_FORMAT)
    roles = resolve_roles(header, ENROLMENT_ROLES)
    types = dict(LINEAGE_TYPES)
    types[roles["iscritti"]] = T.LongType()
    rows = _stream(exact, landing, _schema(header, types), ENROLMENT_FORMAT, max_files)
    out = rows.select(
        *[q(src).alias(role) for role, src in roles.items()],
        *[q(c) for c in ("src_file", "src_line", "loaded_at") if c in header],
    )
    append_to_table(out, table, checkpoint)
    return spark.read.parquet(table)


_PACKED_KEY = re.compile(r"^freq[,_]wstatus[,_]age[,_]unit[,_]geo")


def indicator_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Append delivered indicator release files, every cell as text; returns the table."""
    exact = exact_names(spark)
    header = delivered_header(exact, landing, INDICATOR_FORMAT)
    if not header or not (header[0] == KEY or _PACKED_KEY.match(header[0])):
        raise MissingColumnError(f"first column must hold the packed series key, found {header[:1]}")
    if not any(re.fullmatch(r"y[0-9]{4}", c) for c in header):
        raise MissingColumnError("no year column named 'y' followed by four digits")
    rows = _stream(exact, landing, _schema(header, LINEAGE_TYPES), INDICATOR_FORMAT, max_files)
    append_to_table(rows, table, checkpoint)
    return spark.read.parquet(table)
