"""Column-level operators: alias resolution, year columns, exclusions, unpivots, pivots."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapstar.functions.cells import col_of


class MissingColumnError(ValueError):
    """A required column (or every alias of a role) is absent from the input."""


def q(name: str) -> Column:
    """A column by exact name, safe for names with dots or digits first."""
    return F.col(f"`{name}`")


def resolve_aliases(df: DataFrame, roles: Mapping[str, Sequence[str]], keep: Sequence[str] = ()) -> DataFrame:
    """Give each role the first candidate column present (exact, case-sensitive).

    Fails when a role has no candidate.  Returns the roles in mapping order,
    followed by the ``keep`` columns.
    """
    names = df.columns
    # Spark takes names that differ only in case for the same, so columns are picked by their position.
    numbered = df.toDF(*[f"__column_{i}" for i in range(len(names))])
    picked = []
    for role, candidates in roles.items():
        found = next((c for c in candidates if c in names), None)
        if found is None:
            raise MissingColumnError(f"no column for {role!r}; looked for {list(candidates)}")
        picked.append((found, role))
    picked += [(c, c) for c in keep]
    return numbered.select(*[F.col(f"__column_{names.index(c)}").alias(name) for c, name in picked])


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"missing columns: {missing}")


def year_columns(df: DataFrame, prefix: str = "y") -> list[tuple[str, int]]:
    """Columns named ``prefix`` plus exactly four digits, in file order, with their year."""
    pattern = re.compile(rf"^{re.escape(prefix)}([0-9]{{4}})$")
    found = []
    for c in df.columns:
        m = pattern.match(c)
        if m:
            found.append((c, int(m.group(1))))
    return found


def keep_not_excluded(df: DataFrame, name_col: str, excluded: DataFrame, excluded_col: str = "nome") -> DataFrame:
    """Drop rows whose name is exactly an excluded name; rows with a null name stay.

    The exclusion list is joined (left anti), so it may be any size; adaptive
    execution broadcasts it when it is small.
    """
    names = excluded.select(F.col(excluded_col).alias("__excluded")).where(F.col("__excluded").isNotNull())
    return df.join(names, q(name_col) == F.col("__excluded"), "left_anti")


def unpivot_cells(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    position_col: str | None = None,
    labels: Sequence[str | int] | None = None,
) -> DataFrame:
    """Turn ``columns`` into rows, keeping null values (one row per cell).

    ``labels`` replace the column names in ``name_col``; ``position_col``
    records each column's 1-based position, which fixes output order.
    """
    labels = list(labels) if labels is not None else list(columns)
    entries = []
    for i, (c, lab) in enumerate(zip(columns, labels), start=1):
        fields = [F.lit(lab).alias(name_col), q(c).alias(value_col)]
        if position_col:
            fields.append(F.lit(i).alias(position_col))
        entries.append(F.struct(*fields))
    exploded = df.select(*[q(i) for i in ids], F.inline(F.array(*entries)))
    return exploded


def unpivot_present(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    position_col: str | None = None,
) -> DataFrame:
    """Like :func:`unpivot_cells`, but drops cells whose value is null."""
    return unpivot_cells(df, ids, columns, name_col, value_col, position_col).where(F.col(value_col).isNotNull())


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str | Column],
    category: str | Column,
    measure: str | Column,
    categories: Mapping[str, str],
) -> DataFrame:
    """Sum ``measure`` per group, one column per category (0 when a group has none).

    ``categories`` maps a category value to its output column.  Values are
    given explicitly, so no extra job discovers them.  A group exists when
    any row has its keys, whatever its category.
    """
    cat = col_of(category)
    m = col_of(measure)
    aggs = [
        F.coalesce(F.sum(F.when(cat == F.lit(v), m)), F.lit(0)).cast("long").alias(out)
        for v, out in categories.items()
    ]
    return df.groupBy(*[col_of(k) for k in keys]).agg(*aggs)
