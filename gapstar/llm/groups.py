"""Comparing all members of large groups, spread over tasks, without listing their pairs.

Rows that share a key are candidates for a link.  Each key's rows are tied to its smallest node (the
hub), so keys with the same rows become one group.  Groups are cut into blocks of bounded size, and
each pair of blocks is compared in one step of a task.  What comes out are few links that connect
the same nodes as all links found would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapstar.llm.memo import free_memory
from gapstar.llm.storage import stored

BLOCK_ROWS = 512

#: Slots, as a power of two, in which ``rows_of`` marks nodes: 8 MB of bits, however many nodes there are.
SLOT_BITS = 26


def shared_keys(keys: DataFrame) -> DataFrame:
    """Stored (key, node, hub) of keys that several nodes have.  ``keys`` has columns ``key`` and ``node``."""
    keys = keys.where("key is not null").repartition("key")  # one shuffle, for counting and for joining
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    # most keys are nobody else's; those that are left are few, and stored as they are used several times
    return stored(keys.join(hubs.where("hub < last").select("key", "hub").hint("merge"), "key"), "key_groups")


def hub_members(shared: DataFrame, merge: bool = False) -> DataFrame:
    """Distinct (hub, node): who shares a key with whom, from ``shared_keys``.

    With ``merge``, keys whose rows belong to smaller hubs, too, move to the smallest of these.  That
    makes one group of a family whose members share many different keys.
    """
    if merge:
        smallest = shared.groupBy("node").agg(F.min("hub").alias("smallest"))
        moved = shared.join(smallest, "node").groupBy("key").agg(F.min("smallest").alias("hub"))
        shared = shared.select("key", "node").join(moved, "key")
    return shared.select("hub", "node").distinct()


def _block_counts(members: DataFrame) -> DataFrame:
    return members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))


def paired_blocks(members: DataFrame) -> DataFrame:
    """Send each member of a group to every pair of blocks that its own block is part of.

    Adds ``one`` and ``other``, the numbers of the paired blocks, and ``own``, the member's block.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(_block_counts(members), "hub").withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("one", F.least("own", "with")).withColumn("other", F.greatest("own", "with"))
            .drop("blocks", "with"))


def dealt_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each group into blocks, twice and differently if they need more than one.

    Most links of a large group lie between blocks, but members that are alike almost always get
    connected over others.  ``outsider_blocks`` finds what is still missing.
    """
    deals = F.sequence(F.lit(0), F.when(F.col("blocks") > 1, 1).otherwise(0))
    block = F.pmod(F.xxhash64("node", "deal"), F.col("blocks")) + F.col("deal") * F.col("blocks")
    return (members.join(_block_counts(members), "hub").withColumn("deal", F.explode(deals))
            .select("hub", "node", block.cast("int").alias("one"), block.cast("int").alias("other"),
                    F.lit(0).alias("own")))


def outsider_blocks(members: DataFrame, shared: DataFrame, lows: DataFrame) -> DataFrame:
    """For members of groups of several blocks: pair those who share a key but are not connected yet.

    ``members`` are the groups that were dealt into blocks and ``lows`` the components known since, as
    (node, low).  Merged groups may hold many unlike rows, so the rows of each single hub of ``shared``
    are compared instead: all of them with those outside the hub's main component.  Hubs whose rows are
    connected have no rows in the result.
    """
    dealt = members.join(_block_counts(members).where("blocks > 1"), "hub").select("node").distinct()
    large = hub_members(shared).join(dealt, "node", "left_semi")
    large = large.join(_block_counts(large), "hub").join(lows, "node", "left")
    large = large.withColumn("low", F.coalesce("low", "node"))
    parts = large.groupBy("hub", "low").agg(F.count("*").alias("rows"))
    rest = F.sum("rows") - F.max("rows")
    mains = parts.groupBy("hub").agg(F.max_by("low", F.struct("rows", "low")).alias("main"),
                                     F.ceil(rest / BLOCK_ROWS).cast("int").alias("rest"))
    large = large.join(mains.where("rest > 0"), "hub")
    all_blocks, rest_blocks = F.sequence(F.lit(1), "blocks"), F.sequence(F.lit(1), "rest")
    everyone = large.select("hub", "node", (F.pmod(F.xxhash64("node"), "blocks") + 1).cast("int").alias("one"),
                            F.explode(rest_blocks).alias("other"), F.lit(0).alias("own"))
    outsiders = large.where("low <> main").select(
        "hub", "node", F.explode(all_blocks).alias("one"),
        (F.pmod(F.xxhash64("node"), "rest") + 1).cast("int").alias("other"), F.lit(1).alias("own"))
    return everyone.unionByName(outsiders).withColumn("other", -F.col("other"))


def rows_of(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``node`` is in ``nodes``, and a few others, without shuffling ``rows``.

    Nodes are marked in a bitmap by their hash, which every task gets.  Of long rows, a join then moves only
    those that it is likely to need.
    """
    slot = F.pmod(F.xxhash64("node"), F.lit(1 << SLOT_BITS))
    part, bit = F.shiftright(slot, 15).alias("__part"), slot.bitwiseAND(F.lit((1 << 15) - 1))
    marked = nodes.select(part, bit.alias("__bit")).groupBy("__part").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright("__bit", 3).cast("int") + 1, 1)), 16, 10).cast("int")
    found = rows.withColumn("__bit", bit).withColumn("__part", part).join(F.broadcast(marked), "__part")
    found = found.where(F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1)
    return found.select(*rows.columns)


def compare_blocks(rows: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each pair of blocks; it may return nothing."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_memory()
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            places = batch[["hub", "one", "other"]].to_numpy()
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            found = [compare(batch.iloc[a:b]) for a, b in zip([0, *cuts], cuts)]
            rest = batch.iloc[cuts[-1] if len(cuts) else 0:]
            found = [f for f in found if f is not None]
            if found:
                yield pd.concat(found, ignore_index=True)
        if rest is not None and (last := compare(rest)) is not None:
            yield last

    place = ["hub", "one", "other"]
    return rows.repartition(*place).sortWithinPartitions(*place).mapInPandas(run, schema)


def between_blocks(group: pd.DataFrame) -> np.ndarray:
    """Which pairs of rows this pair of blocks is for: all of one block, or one against the other."""
    if group["one"].iat[0] == group["other"].iat[0]:
        return ~np.eye(len(group), dtype=bool)
    own, nodes = group["own"].to_numpy(), group["node"].to_numpy()
    return (own[:, None] != own) & (nodes[:, None] != nodes)


def common_counts(sets: list[np.ndarray], columns: int = 8_192) -> np.ndarray:
    """How many elements each two of the given sets of distinct numbers have in common."""
    sizes = np.array([len(s) for s in sets])
    own = np.repeat(np.arange(len(sets)), sizes)
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    keep = shared[value]
    own, value = own[keep], place[value[keep]]
    order = np.argsort(value, kind="stable")
    own, value = own[order], value[order]
    common = np.zeros((len(sets), len(sets)), "float32")
    for first in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(value, [first, first + columns])
        part = np.zeros((len(sets), min(columns, int(shared.sum()) - first)), "float32")
        part[own[a:b], value[a:b] - first] = 1
        common += part @ part.T
    common[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return common


def lowest_reachable(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each row reaches over a symmetric matrix of links."""
    low = nodes.copy()
    rows, columns = np.nonzero(linked)
    while True:
        after = low.copy()
        np.minimum.at(after, rows, low[columns])
        if (after == low).all():
            return low
        low = after
