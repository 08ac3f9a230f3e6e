"""Gapless surrogate keys and dimensions.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps.  :func:`sequential_key` numbers
rows 1..n in a total order with neither problem:

1. identical rows are collapsed to one row and a count, so a hot group of
   copies costs one row, not a third of the table in one task;
2. rows are cut into *buckets* that follow the order (for example source file
   and a block of source lines) and given a running count inside each bucket
   with a window partitioned by bucket;
3. bucket totals (one row per bucket) get a running offset;
4. each row's key is its bucket offset plus its running count, and copies are
   expanded back into consecutive keys - in parallel chunks for large groups.

The window orders by the requested order and then by every column, so the
numbering is a pure function of the data: a re-run task after an executor loss
gives the same keys, whatever the partitioning.  Rows with their running counts
are stored once, under the shared checkpoint folder, before steps 3 and 4 use
them; calling :func:`sequential_key` therefore runs a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapstar.functions.cells import col_of
from gapstar.sources.tables import store

# Source lines per bucket when numbering in file order.  A bucket is one window
# partition, so this bounds the rows one task sorts; the offset table has one
# row per bucket.
LINES_PER_BUCKET = 1 << 18

# Copies expanded by one task before a large group is spread over the cluster.
EXPAND_CHUNK = 1 << 16


def source_buckets(file_col: str | Column = "src_file", line_col: str | Column = "src_line",
                   lines_per_bucket: int = LINES_PER_BUCKET) -> list[Column]:
    """Buckets that follow source order: the file, then a block of its lines."""
    return [col_of(file_col), F.floor(col_of(line_col) / F.lit(lines_per_bucket))]


def sequential_key(
    df: DataFrame,
    order: Sequence[str | Column],
    key: str = "row_key",
    buckets: Sequence[str | Column] | None = None,
    within: Sequence[str | Column] | None = None,
    collapse_copies: bool = True,
    expand_chunk: int = EXPAND_CHUNK,
    copies: str | None = None,
    expand: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering rows 1..n without gaps in ascending ``order``.

    ``order`` expressions sort ascending with nulls first.  ``buckets`` must be
    non-decreasing along that order (each is a coarser copy of a leading order
    column); without them all rows share one window partition, which suits only
    small inputs such as dimensions.  With ``within``, numbering restarts at 1
    in each group of those expressions, which must then lead ``buckets``.
    Rows equal in every column may take their keys in either order.  With
    ``collapse_copies=False`` the caller promises that no two rows tie on
    ``order``, which skips the collapsing aggregation.  With ``copies``, the
    caller has already collapsed identical rows (for example before an unpivot
    multiplied them) and that column says how many rows each one stands for;
    such a row is numbered as that many consecutive keys and the column is
    dropped.  With ``expand=False`` it stays one row with its first key, for
    callers that spread the keys themselves.  ``tasks`` is the number of tasks that
    buckets are dealt to; copies are then collapsed where their bucket is
    numbered, which shuffles the rows once instead of twice.

    The key comes first, followed by the input columns unchanged.
    """
    cols = [c for c in df.columns if c != copies]
    within = list(within or [])
    buckets = list(buckets or [])
    n_within = len(within)
    bucket_exprs = within + buckets if buckets or within else [F.lit(0)]
    b_names = [f"__b{i}" for i in range(len(bucket_exprs))]
    o_names = [f"__o{i}" for i in range(len(order))]

    derived = [
        *[col_of(e).alias(n) for e, n in zip(order, o_names)],
        *[col_of(e).alias(n) for e, n in zip(bucket_exprs, b_names)],
    ]
    if copies is not None:
        grouped = df.select(*[F.col(f"`{c}`") for c in cols], F.col(f"`{copies}`").cast("long").alias("__n"))
        grouped = grouped.select("*", *derived)
        tiebreak = [F.col(f"`{c}`") for c in cols]
    elif collapse_copies and tasks:
        dealt = df.withColumn("__bk", F.struct(*[col_of(e).alias(n) for e, n in zip(bucket_exprs, b_names)]))
        counted = dealt.repartition(tasks, "__bk").groupBy("__bk", *[F.col(f"`{c}`") for c in cols]).agg(
            F.count(F.lit(1)).alias("__n"))
        grouped = counted.select("*", *derived)
        tiebreak = [F.col(f"`{c}`") for c in cols]
    elif collapse_copies:
        # Order and bucket are functions of the row, so they are added after
        # the copies are counted; partial aggregation folds copies map-side.
        counted = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
        grouped = counted.select("*", *derived)
        tiebreak = [F.col(f"`{c}`") for c in cols]
    else:
        grouped = df.select("*", *derived, F.lit(1).cast("long").alias("__n"))
        tiebreak = []

    # One struct names the bucket: it is never null and compares null fields
    # as equal, so the join below is null-safe on plain equality.
    if "__bk" not in grouped.columns:
        grouped = grouped.withColumn("__bk", F.struct(*b_names))
    in_bucket = Window.partitionBy("__bk").orderBy(*o_names, *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The rows are used several times from here on, and nested numberings would multiply that.
    running = store(grouped.withColumn("__end", F.sum("__n").over(in_bucket)).drop(*o_names), "numbering")

    totals = running.groupBy("__bk", *b_names).agg(F.sum("__n").alias("__bn"))
    w_names, rest_names = b_names[:n_within], b_names[n_within:]
    offsets_window = Window.partitionBy(*w_names).orderBy(*rest_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        F.col("__bk").alias("__bk_o"),
        F.coalesce(F.sum("__bn").over(offsets_window), F.lit(0)).alias("__off"),
    )
    # One short row per bucket: sent to all tasks, it saves shuffling every row again.
    placed = running.join(F.broadcast(offsets), F.col("__bk") == F.col("__bk_o"), "inner").withColumn(
        "__start", F.col("__off") + F.col("__end") - F.col("__n") + 1
    )

    keyed = placed.select(F.col("__start").cast("long").alias(key), *[F.col(f"`{c}`") for c in cols], "__n")
    if not expand or (not collapse_copies and copies is None):
        return keyed.drop("__n")
    return expand_copies(keyed, key, "__n", expand_chunk)


def reserve_keys(df: DataFrame, counts: Sequence[Column], order: Sequence[str], buckets: Sequence[str | Column],
                 key: str) -> DataFrame:
    """Reserve consecutive keys for several series of numbers in one pass over ``df``.

    Keys run 1..n through the whole first series, then through the second, and so on; within a series they
    follow ``order``.  ``counts`` says for each series how many keys a row takes in it, possibly none.  Adds the
    array ``key``: the row's first key in each series.  ``buckets`` are as for :func:`sequential_key`.  Wide
    rows are numbered this way before they are unpivoted, so that one row is shuffled instead of one per cell.
    """
    names = [f"__n{i}" for i in range(len(counts))]
    cols = [F.col(f"`{c}`") for c in df.columns]
    bucket = F.struct(*[col_of(b).alias(f"__b{i}") for i, b in enumerate(buckets)])
    # Counts are worked out where the bucket is numbered, so they are not shuffled with the rows.
    dealt = df.select(*cols, bucket.alias("__bk")).repartition("__bk")
    counted = dealt.select("*", *[c.cast("long").alias(n) for c, n in zip(counts, names)])
    in_bucket = Window.partitionBy("__bk").orderBy(*order, *cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.array(*[F.sum(n).over(in_bucket) - F.col(n) for n in names])
    running = store(counted.select("*", before.alias("__before")), "numbering")

    totals = running.groupBy("__bk").agg(*[F.sum(n).alias(n) for n in names])
    per_series = totals.select("__bk", F.posexplode(F.array(*names)).alias("__series", "__total"))
    earlier = Window.orderBy("__series", "__bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_series.select("__bk", F.struct("__series", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("n")).alias("__o"))
    offsets = offsets.groupBy(F.col("__bk").alias("__bk_o")).agg(F.sort_array(F.collect_list("__o"))["n"].alias("__offsets"))
    placed = running.join(F.broadcast(offsets), F.col("__bk") == F.col("__bk_o"))
    return placed.select(*cols, F.zip_with("__before", "__offsets", lambda b, o: b + o + 1).alias(key))


def expand_copies(df: DataFrame, key: str, copies: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row as often as its column ``copies`` says, with consecutive keys from ``key`` on.

    The column ``copies`` is dropped.  More than ``chunk`` copies are expanded by several tasks.
    """
    n = F.col(copies)
    small = df.where(n <= chunk).withColumn("__i", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    # A large group of copies: emit one row per chunk, spread the chunks over
    # the cluster, then expand each chunk in its own task.
    first = F.col("__c") * chunk
    large = (
        df.where(n > chunk)
        .withColumn("__c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))))
        .repartition(key, "__c")
        .withColumn("__i", F.explode(F.sequence(first, F.least(first + chunk, n) - 1)))
        .drop("__c")
    )
    return small.unionByName(large).withColumn(key, F.col(key) + F.col("__i")).drop("__i", copies)


def dimension_sorted(df: DataFrame, value: str, key: str, name: str | None = None) -> DataFrame:
    """Distinct values of ``value`` numbered 1..n in code-point order, null last.

    Null is a member of its own.  Returns ``key, name``.
    """
    name = name or value
    v = F.col(f"`{value}`")
    members = df.select(v.alias(name)).distinct()
    m = F.col(f"`{name}`")
    keyed = sequential_key(
        members,
        order=[m.isNull(), m],
        key=key,
        buckets=[m.isNull(), F.substring(m, 1, 2)],
        collapse_copies=False,
    )
    return keyed


def dimension_first_seen(
    df: DataFrame,
    value: str | Column,
    key: str,
    name: str,
    file_col: str = "src_file",
    line_col: str = "src_line",
) -> DataFrame:
    """Distinct values numbered 1..n by first appearance in source order.

    Returns ``name, key``.
    """
    firsts = df.groupBy(col_of(value).alias(name)).agg(
        F.min(F.struct(F.col(file_col).alias("f"), F.col(line_col).alias("l"))).alias("__first")
    )
    keyed = sequential_key(
        firsts,
        order=[F.col("__first.f"), F.col("__first.l"), F.col(f"`{name}`")],
        key=key,
        buckets=source_buckets("__first.f", "__first.l"),
        collapse_copies=False,
    )
    return keyed.select(name, key)


def max_key(dim: DataFrame, key: str) -> Column:
    """The dimension's highest key (0 when it is empty), as a scalar subquery."""
    return dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def dimension_extend(existing: DataFrame, values: DataFrame, key: str, value: str) -> DataFrame:
    """Keep existing members and append unseen values ascending from the highest key + 1.

    ``values`` has a column ``value``; null values are ignored.  Extending
    twice with the same values changes nothing.  Keys are only safe with one
    writer at a time.
    """
    new = (
        values.select(F.col(value)).where(F.col(value).isNotNull()).distinct()
        .join(existing.select(F.col(value)), on=value, how="left_anti")
    )
    numbered = sequential_key(new, order=[F.col(value)], key="__rank", collapse_copies=False)
    appended = numbered.select(
        (max_key(existing, key) + F.col("__rank")).cast("long").alias(key), F.col(value).cast("long").alias(value)
    )
    return existing.select(F.col(key).cast("long"), F.col(value).cast("long")).unionByName(appended)
