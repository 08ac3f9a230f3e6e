"""Gapless keys against a brute-force numbering, including hot groups of copies."""

import random
from collections import Counter

from pyspark.sql import functions as F

from gapstar.operators.keys import sequential_key, source_buckets


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for line in range(1, 300):
        f = rnd.choice(["a.csv", "b.csv", None])
        rows.append((f, line, rnd.choice(["x", "y", None])))
    # A hot group: one row delivered 40 times, and a few plain copies.
    rows += [("a.csv", 5, "hot")] * 40 + rows[10:20]
    return rows


def _brute(rows):
    """Sort by (file nulls first, line) and number 1..n."""
    key = lambda r: (r[0] is not None, r[0] or "", r[1], r[2] is not None, r[2] or "")
    return [(i + 1, *r) for i, r in enumerate(sorted(rows, key=key))]


def _by_order(result):
    # Copies may swap keys among themselves, so compare the rows in key order.
    return [tuple(r)[1:] for r in sorted(result, key=lambda r: r[0])]


def test_keys_are_gapless_and_follow_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "src_file string, src_line long, v string")
    # A tiny chunk sends the hot group through the spread-out expansion.
    got = sequential_key(df, order=["src_file", "src_line", "v"], key="k",
                         buckets=source_buckets(lines_per_bucket=64), expand_chunk=3).collect()
    assert sorted(r.k for r in got) == list(range(1, len(rows) + 1))
    assert _by_order(got) == [r[1:] for r in _brute(rows)]


def test_precounted_copies_number_like_the_copies(spark):
    rows = _rows(11)
    counted = Counter(rows)
    df = spark.createDataFrame([(*r, n) for r, n in counted.items()],
                               "src_file string, src_line long, v string, n long")
    got = sequential_key(df, order=["src_file", "src_line", "v"], key="k",
                         buckets=source_buckets(lines_per_bucket=64), expand_chunk=3, copies="n").collect()
    assert got[0].__fields__ == ["k", "src_file", "src_line", "v"]
    assert sorted(r.k for r in got) == list(range(1, len(rows) + 1))
    assert _by_order(got) == [r[1:] for r in _brute(rows)]


def test_numbering_restarts_within_groups(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "src_file string, src_line long, v string")
    got = sequential_key(df, order=["src_line"], key="k", within=[F.col("src_file")],
                         buckets=[F.floor(F.col("src_line") / 50)], expand_chunk=3).collect()
    for f in ("a.csv", "b.csv", None):
        part = sorted((r.k, r.src_line) for r in got if r.src_file == f)
        assert [k for k, _ in part] == list(range(1, len(part) + 1))
        assert [line for _, line in part] == sorted(r[1] for r in rows if r[0] == f)
