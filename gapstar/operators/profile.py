"""Profiling operators: nulls, exact and estimated cardinality, category domains, ranges.

Wide tables are profiled without one job per column.  Per-column counts come
from one aggregate; anything that needs values (exact distincts, domains) is
computed on one long ``(column, value)`` table aggregated per value, which
Spark combines map-side, so a hot value costs one row per task.  Category
lists are only collected for columns already known to have at most nine
values, so nothing unbounded is ever gathered into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapstar.functions.cells import clean_text, parse_number
from gapstar.operators.columns import q
from gapstar.sources.tables import store, tasks_for

CATEGORY_MIN = 2
CATEGORY_MAX = 9

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def as_text(df: DataFrame, c: str) -> Column:
    """A column as text; timestamps keep microseconds, so text compares like the value."""
    return q(c).cast("string")


def value_table(
    df: DataFrame,
    columns: Sequence[str],
    value=None,
    file_col: str = "src_file",
    line_col: str = "src_line",
    with_first: bool = True,
) -> DataFrame:
    """``pos, column_name, value, n[, first]``: one row per distinct value of each column.

    ``value`` maps a text column to the value to profile (default: the text).
    ``first`` is the earliest (file, line) where the value appears.
    """
    value = value or (lambda c: c)
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), value(as_text(df, c)).alias("value"))
        for i, c in enumerate(columns, start=1)
    ]
    lineage = [q(file_col).alias("__f"), q(line_col).alias("__l")] if with_first else []
    long = df.select(*lineage, F.inline(F.array(*entries)))
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_first:
        aggs.append(F.min(F.struct(F.col("__f").alias("f"), F.col("__l").alias("l"))).alias("first"))
    return long.groupBy("pos", "column_name", "value").agg(*aggs)


def column_stats(values: DataFrame) -> DataFrame:
    """Per column: nulls, distinct values (null counted once), numeric readability and range."""
    num = parse_number(F.col("value"))
    return values.groupBy("pos", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_count"),
        F.count("value").alias("__present"),
        F.count(num).alias("__numeric"),
        F.min(num).alias("__min"),
        F.max(num).alias("__max"),
    )


def category_lists(values: DataFrame, stats: DataFrame) -> DataFrame:
    """``pos, categories``: values of low-cardinality columns in order of first appearance."""
    small = stats.where(F.col("distinct_count").between(CATEGORY_MIN, CATEGORY_MAX)).select("pos")
    # One short row per column: without the broadcast all values of a column would meet in one task.
    return (
        values.join(F.broadcast(small), "pos", "left_semi")
        .groupBy("pos")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("first"), F.col("value")))).alias("__c"))
        .select("pos", F.transform("__c", lambda s: s["value"]).alias("categories"))
    )


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    null_tokens: Sequence[str],
    file_col: str = "src_file",
    line_col: str = "src_line",
) -> DataFrame:
    """Profile ``columns`` taken as text.

    A cell is null when null or exactly one of ``null_tokens``; other cells are
    cleaned (double quotes deleted, outer white space removed).  Returns
    ``column_name, null_count, distinct_count, categories, min_value,
    max_value``: categories only for 2..9 distinct values (null included), in
    order of first appearance; the range only for other columns whose every
    non-null value is a number.  The table is read once: its distinct values are
    stored and serve both the statistics and the categories.
    """
    tokens = list(null_tokens)

    def cleaned(c: Column) -> Column:
        return F.when(c.isNotNull() & ~c.isin(tokens), clean_text(c))

    values = store(value_table(df, columns, cleaned, file_col, line_col), "profile_values")
    stats = column_stats(values)
    cats = category_lists(values, stats)
    numeric = (F.col("__present") > 0) & (F.col("__present") == F.col("__numeric")) & F.col("categories").isNull()
    return (
        stats.join(cats, "pos", "left")
        .select(
            "pos", "column_name", "null_count", "distinct_count", "categories",
            F.when(numeric, F.col("__min")).alias("min_value"),
            F.when(numeric, F.col("__max")).alias("max_value"),
        )
        .orderBy("pos")
        .drop("pos")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``pos, column_name, null_count`` for every column, from one aggregate."""
    counts = df.agg(*[F.count_if(q(c).isNull()).alias(f"__{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(i + 1).alias("pos"), F.lit(c).alias("column_name"), F.col(f"__{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.inline(F.array(*entries)))


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``pos, column_name, distinct_estimate``: HyperLogLog++ estimates of non-null distincts.

    The table is unpivoted to (column, value) and one sketch is kept per
    column; each task combines its rows into one sketch per column before the
    shuffle, so the final merge sees one small sketch per task.  ``rsd`` is
    the relative standard deviation; 0.01 keeps estimates well within 5% of
    the exact count.
    """
    entries = [F.struct(F.lit(i + 1).alias("pos"), F.lit(c).alias("column_name"), as_text(df, c).alias("value"))
               for i, c in enumerate(df.columns)]
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("pos", "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate")
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def ranges(df: DataFrame, stats: DataFrame) -> DataFrame:
    """``pos, column_name, min_value, max_value`` of numeric, non-category columns of ``df``.

    Numeric means a numeric type, or text whose every non-null value is
    exactly a number (no padding).  ``stats`` has the range already, so the
    table is not read again.
    """
    typed = F.col("column_name").isin(numeric_columns(df))
    numeric = (F.col("__present") > 0) & (typed | (F.col("__present") == F.col("__numeric")))
    return stats.where(numeric & ~F.col("distinct_count").between(CATEGORY_MIN, CATEGORY_MAX)).select(
        "pos", "column_name", F.col("__min").alias("min_value"), F.col("__max").alias("max_value")
    )


def domains(df: DataFrame) -> DataFrame:
    """``pos, column_name, value, position``: values of 2..9-value columns by first appearance."""
    values = store(value_table(df, df.columns), "profile_values")
    small = column_stats(values).where(F.col("distinct_count").between(CATEGORY_MIN, CATEGORY_MAX)).select("pos")
    w = Window.partitionBy("pos").orderBy("first", "value")
    # One short row per column: without the broadcast all values of a column would meet in one task.
    return (
        values.join(F.broadcast(small), "pos", "left_semi")
        .select("pos", "column_name", "value", F.row_number().over(w).alias("position"))
    )


def duplicate_summary(df: DataFrame, place: Sequence[str] = ("src_file", "src_line")) -> DataFrame:
    """``row_count, distinct_rows, repeated_rows, extra_copies`` over full rows.

    Rows are dealt out by their columns ``place``, which copies share, to as many tasks as the table needs.
    """
    per_row = df.repartition(tasks_for(df), *[q(c) for c in place]).groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("__n") > 1).cast("long").alias("repeated_rows"),
    ).select(
        "row_count", "distinct_rows", "repeated_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
    )
