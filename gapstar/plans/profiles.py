"""Profiles of the raw source tables: nulls, cardinality, domains, ranges, duplicates.

These answer "what does the delivered data look like?" before any cleaning:
which columns have gaps, which hold a handful of categories, which are really
numbers, and how many rows were delivered twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapstar.functions.cells import PROFILE_NULL_TOKENS
from gapstar.operators import profile as pr
from gapstar.plans.company import SOURCE_COLUMNS as FILING_COLUMNS

ENROLMENT_COLUMNS = ["ANNO", "AteneoCOD", "AteneoNOME", "DESC_FoET2013", "Sesso", "ISC"]


def indicator_columns(raw: DataFrame) -> list[str]:
    """The packed key and the year columns: every column before the lineage."""
    return [c for c in raw.columns if c not in ("src_file", "src_line", "released_at")]


def company_profile(raw: DataFrame) -> DataFrame:
    """Profile the seventeen source columns of the company filings."""
    return pr.profile_columns(raw, FILING_COLUMNS, PROFILE_NULL_TOKENS)


def enrolment_profile(raw: DataFrame) -> DataFrame:
    """Profile the six source columns of the enrolment extract, every value as text."""
    return pr.profile_columns(raw, ENROLMENT_COLUMNS, PROFILE_NULL_TOKENS)


def indicator_profile(raw: DataFrame) -> DataFrame:
    """Profile the packed key and year columns of the indicator series."""
    return pr.profile_columns(raw, indicator_columns(raw), PROFILE_NULL_TOKENS)


def _per_table(tables: Mapping[str, DataFrame], fn) -> DataFrame:
    parts = [fn(df).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, null_count, rank`` for columns with real nulls."""
    counts = _per_table(tables, pr.null_counts).where(F.col("null_count") > 0)
    w = Window.partitionBy("table_name").orderBy(F.col("null_count").desc(), F.col("pos"))
    return counts.select("table_name", "column_name", F.col("null_count").cast("long"),
                         F.rank().over(w).cast("int").alias("rank"))


def _values(df: DataFrame) -> DataFrame:
    return pr.value_table(df, df.columns, with_first=False)


def raw_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, distinct_count``: exact, null counted once."""
    def one(df):
        return pr.column_stats(_values(df))
    return _per_table(tables, one).select("table_name", "column_name", "distinct_count")


def raw_category_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value, position`` for columns with 2..9 values."""
    return _per_table(tables, pr.domains).select("table_name", "column_name", "value", F.col("position").cast("int"))


def raw_numeric_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, min_value, max_value`` of numeric, non-category columns."""
    def one(df):
        stats = pr.column_stats(_values(df))
        return pr.ranges(df, stats)
    return _per_table(tables, one).select("table_name", "column_name", "min_value", "max_value")


def approx_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, distinct_estimate`` within a few percent of the exact count."""
    return _per_table(tables, pr.approx_distinct).select("table_name", "column_name", "distinct_estimate")


def raw_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, distinct_rows, repeated_rows, extra_copies`` per table."""
    return _per_table(tables, pr.duplicate_summary).select(
        "table_name", "row_count", "distinct_rows", "repeated_rows", "extra_copies"
    )


# --- Reference SQL (DuckDB) ---------------------------------------------------
# Built from a column list: each SQL text states the rule for one column and is
# repeated over the table's columns.

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in PROFILE_NULL_TOKENS)
_NUM = "^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$"


def _clean_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL "
            f"ELSE regexp_replace(replace({c}, '\"', ''), '^\\s+|\\s+$', '', 'g') END")


def profile_sql(table: str, columns: list[str], text_cast: bool = True) -> str:
    """Reference SQL of :func:`gapstar.operators.profile.profile_columns` over ``columns``."""
    parts = []
    for i, c in enumerate(columns, start=1):
        v = f"CAST(\"{c}\" AS VARCHAR)" if text_cast else f'"{c}"'
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS column_name, {_clean_sql(v)} AS value, src_file, src_line FROM {table}"
        )
    long = "\n UNION ALL ".join(parts)
    return f"""
WITH long AS ({long}),
vals AS (
  SELECT pos, column_name, value, count(*) AS n, min(src_file || chr(1) || lpad(CAST(src_line AS VARCHAR), 20, '0')) AS first
  FROM long GROUP BY ALL
),
st AS (
  SELECT pos, column_name, CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_count,
         count(*) AS distinct_count, count(value) AS present,
         count(CASE WHEN regexp_matches(value, '{_NUM}') THEN TRY_CAST(value AS DOUBLE) END) AS numeric,
         min(CASE WHEN regexp_matches(value, '{_NUM}') THEN TRY_CAST(value AS DOUBLE) END) AS lo,
         max(CASE WHEN regexp_matches(value, '{_NUM}') THEN TRY_CAST(value AS DOUBLE) END) AS hi
  FROM vals GROUP BY ALL
),
cats AS (
  SELECT v.pos, list(v.value ORDER BY v.first) AS categories
  FROM vals v JOIN st ON st.pos = v.pos WHERE st.distinct_count BETWEEN 2 AND 9 GROUP BY v.pos
)
SELECT st.column_name, st.null_count, st.distinct_count, cats.categories,
       CASE WHEN cats.categories IS NULL AND present > 0 AND present = numeric THEN lo END AS min_value,
       CASE WHEN cats.categories IS NULL AND present > 0 AND present = numeric THEN hi END AS max_value
FROM st LEFT JOIN cats ON cats.pos = st.pos
"""


COMPANY_PROFILE_SQL = profile_sql("filings_raw", FILING_COLUMNS)
ENROLMENT_PROFILE_SQL = profile_sql("enrolment_raw", ENROLMENT_COLUMNS)
INDICATOR_PROFILE_SQL = profile_sql(
    "indicator_raw", ["freq_wstatus_age_unit_geo", *[f"y{y}" for y in range(2009, 2025)]]
)


# Columns of the three raw tables and their kind, for the reference SQL below.
_YEARS = [f"y{y}" for y in range(2009, 2025)]
RAW_SCHEMAS = {
    "enrolment_raw": [("ANNO", "text"), ("AteneoCOD", "text"), ("AteneoNOME", "text"), ("DESC_FoET2013", "text"),
                      ("Sesso", "text"), ("ISC", "number"), ("src_file", "text"), ("src_line", "number"),
                      ("loaded_at", "time")],
    "filings_raw": [*[(c, "text") for c in FILING_COLUMNS], ("src_file", "text"), ("src_line", "number"),
                    ("received_at", "time")],
    "indicator_raw": [("freq_wstatus_age_unit_geo", "text"), *[(c, "text") for c in _YEARS], ("src_file", "text"),
                      ("src_line", "number"), ("released_at", "time")],
}


def _each_column(template) -> str:
    parts = []
    for table, cols in RAW_SCHEMAS.items():
        for pos, (c, kind) in enumerate(cols, start=1):
            parts.append(template(table, pos, f'"{c}"', c, kind))
    return "\n UNION ALL ".join(parts)


def _distinct_sql(t, pos, qc, c, kind):
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, {pos} AS pos, "
            f"count(DISTINCT {qc}) + CAST(count(*) FILTER (WHERE {qc} IS NULL) > 0 AS BIGINT) AS distinct_count, "
            f"count({qc}) AS present, "
            + (f"count({qc}) AS numeric, min(CAST({qc} AS DOUBLE)) AS lo, max(CAST({qc} AS DOUBLE)) AS hi "
               if kind == "number" else
               f"count(CASE WHEN regexp_matches(CAST({qc} AS VARCHAR), '{_NUM}') THEN TRY_CAST(CAST({qc} AS VARCHAR) AS DOUBLE) END) AS numeric, "
               f"min(CASE WHEN regexp_matches(CAST({qc} AS VARCHAR), '{_NUM}') THEN TRY_CAST(CAST({qc} AS VARCHAR) AS DOUBLE) END) AS lo, "
               f"max(CASE WHEN regexp_matches(CAST({qc} AS VARCHAR), '{_NUM}') THEN TRY_CAST(CAST({qc} AS VARCHAR) AS DOUBLE) END) AS hi ")
            + f"FROM {t}")


RAW_NULL_COUNTS_SQL = f"""
SELECT table_name, column_name, null_count,
       CAST(rank() OVER (PARTITION BY table_name ORDER BY null_count DESC, pos) AS INTEGER) AS rank
FROM ({_each_column(lambda t, pos, qc, c, kind: f"SELECT '{t}' AS table_name, '{c}' AS column_name, {pos} AS pos, count(*) FILTER (WHERE {qc} IS NULL) AS null_count FROM {t}")})
WHERE null_count > 0
"""

RAW_DISTINCT_COUNTS_SQL = f"""
SELECT table_name, column_name, distinct_count FROM ({_each_column(_distinct_sql)})
"""

RAW_NUMERIC_RANGES_SQL = f"""
SELECT table_name, column_name, lo AS min_value, hi AS max_value FROM ({_each_column(_distinct_sql)})
WHERE present > 0 AND present = numeric AND distinct_count NOT BETWEEN 2 AND 9
"""

RAW_CATEGORY_DOMAINS_SQL = f"""
WITH vals AS ({_each_column(lambda t, pos, qc, c, kind: f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({qc} AS VARCHAR) AS value, min(src_file || chr(1) || lpad(CAST(src_line AS VARCHAR), 20, '0')) AS first FROM {t} GROUP BY {qc}")}),
sizes AS (SELECT table_name, column_name FROM vals GROUP BY ALL HAVING count(*) BETWEEN 2 AND 9)
SELECT v.table_name, v.column_name, v.value,
       CAST(row_number() OVER (PARTITION BY v.table_name, v.column_name ORDER BY v.first) AS INTEGER) AS position
FROM vals v JOIN sizes USING (table_name, column_name)
"""

RAW_DUPLICATE_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows, "
    f"count(*) FILTER (WHERE n > 1) AS repeated_rows, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(chr(34) + c + chr(34) for c, _ in cols)})"
    for t, cols in RAW_SCHEMAS.items()
)
