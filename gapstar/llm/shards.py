"""Cutting a corpus into shards of near equal size, equal texts together.

Texts are ordered by a hash, which puts equal ones side by side, and the order is cut into shards.
Sizes are summed for ``CELLS`` stretches of the order, a table of fixed length however large the
corpus is.  A binary search over these sums finds the smallest capacity that the shards can do with,
checked by filling one shard after the other; cuts are then made within that capacity, as near to
even as it allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapstar.llm.storage import stored

CELLS = 1 << 16
LANES = 1 << 12
ROW_BYTES = 16


def _shards_needed(ends: list[int], capacity: int) -> int:
    """How many shards are filled when each takes as many cells as fit."""
    cell = count = 0
    while cell < len(ends) - 1:
        cell = bisect_right(ends, ends[cell] + capacity) - 1
        count += 1
    return count


def even_cuts(sizes: list[int], shards: int) -> list[int]:
    """First cell of every shard but the first, so that the largest shard is as small as possible."""
    ends = [0, *accumulate(sizes)]
    total, cells = ends[-1], len(sizes)
    low, high = max([total // shards, *sizes]), total
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    earliest = [cells]  # from where on the rest still fits into the shards that are left
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts = [0]
    for shard in range(1, shards):
        fair = bisect_left(ends, total * shard / shards)
        if fair and total * shard / shards - ends[fair - 1] < ends[min(fair, cells)] - total * shard / shards:
            fair -= 1
        latest = bisect_right(ends, ends[cuts[-1]] + low) - 1
        cuts.append(min(latest, max(fair, earliest[shards - shard], cuts[-1])))
    return cuts[1:]


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents out to ``shards`` shards whose sizes are near equal.

    ``docs`` has ``doc_id`` and ``text``.  Returns, for each row, ``doc_id``, ``size`` (UTF-8 bytes
    of the text plus ``ROW_BYTES``; a null text has none), ``text_crc32``, ``shard`` from 0 and
    ``slot``, the row's place in its shard, without gaps from 0.  Equal texts share a shard, so a
    text whose copies outweigh a fair share makes its shard larger; null texts count as equal.
    """
    text = F.col("text")
    rows = stored(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
    ), "shards")
    sizes = dict(rows.groupBy("cell").agg(F.sum("size")).collect())  # CELLS rows at most
    cuts = even_cuts([sizes.get(cell, 0) for cell in range(CELLS)], shards)
    number = sum((F.col("cell") >= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    lane = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(LANES)).cast("int")
    rows = rows.select("doc_id", "size", "text_crc32", number.alias("shard"), lane.alias("lane"))
    counts = rows.groupBy("shard", "lane").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "lane", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32"))
    return (rows.join(starts, ["shard", "lane"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + place - 1).alias("slot")))
