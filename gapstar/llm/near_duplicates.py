"""Near-duplicate documents by word shingles, from bottom-k sketches of one hash function.

Each document keeps the smallest hashes of its shingles.  Documents that share retained hashes meet in
inverted lists; the overlap of two sketches estimates how alike the documents are, and those that may
be alike enough are confirmed on their full shingle sets.

The lists are kept for runs of neighbouring retained hashes, so that documents which merely share
common phrases seldom meet.  Two complete sets alike enough always have such a run in common.  Sketches
of longer documents lack one about once in 10^7 pairs that are just alike enough, and less otherwise.

Only groups are wanted, not all links.  Large families of near copies are therefore first linked up in
small random blocks; after that only those members that are still apart are compared with all that share a list with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapstar.llm.components import component_lows
from gapstar.llm.groups import (between_blocks, common_counts, compare_blocks, dealt_blocks, hub_members,
                                lowest_reachable, outsider_blocks, rows_of, shared_keys)
from gapstar.llm.hashing import StretchHasher, mix
from gapstar.llm.memo import chunks, free_memory
from gapstar.llm.shingles import shingle_sets
from gapstar.llm.storage import stored

SKETCH = 48

#: Characters that are hashed together.  Hashing takes over a hundred bytes for each.
HASH_CHARS = 250_000


def _split(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(hashes, np.cumsum(counts)[:-1])


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size of its shingle set, two numbers that identify the set, and its sketch."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_memory()
        hasher = StretchHasher()
        for batch in batches:
            sizes, sketches, sums = [], [], []
            for texts in chunks(batch["text"], HASH_CHARS):
                hashes, counts = shingle_sets(texts, width, hasher)
                sets = _split(hashes, counts)
                sizes += counts.tolist()
                sketches += [s[:SKETCH].view("int64") for s in sets]
                sums += [(s.sum(dtype="uint64"), mix(s).sum(dtype="uint64")) for s in sets]
            sums = np.array(sums, "uint64").reshape(-1, 2).view("int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes,
                                "set_a": sums[:, 0], "set_b": sums[:, 1], "sketch": sketches})

    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sign, schema)


def _candidate_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, node): one key for each run of neighbouring hashes in a sketch.

    Among the joint hashes of two sets, those of one set only cut the common ones into runs.  At 80 %
    the longest run has three hashes or more, but for a joint size of five, where it may have two.
    """
    length = 3 if percent >= 80 else 2 if percent >= 67 else 1

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(0), F.size("sketch") - length)
        keys = F.transform(starts, lambda i: F.xxhash64(*[F.get("sketch", i + k) for k in range(length)]))
        return F.when(F.size("sketch") >= length, keys).otherwise(F.array().cast("array<long>"))

    keys = runs(length)
    if length == 3:
        keys = F.when(F.col("n_shingles") <= 5, F.concat(keys, runs(2))).otherwise(keys)
    return sets.select("node", F.explode(keys).alias("key"))


def _maybe_alike(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs whose sketches leave room for the wanted likeness, at five standard deviations."""
    # up to its reach a sketch is complete, so two of them are up to the lower reach
    reach = np.array([s[-1] if n > SKETCH else np.iinfo("uint64").max for s, n in zip(sketches, sizes)], "uint64")
    below = np.array([np.searchsorted(s, np.minimum(reach, own), "right") for s, own in zip(sketches, reach)])
    shared = common_counts(sketches)
    union = np.maximum(below + below.T - shared, 1)
    wanted = percent / 100
    alike = shared / union + 5 * np.sqrt(wanted * (1 - wanted) / union) >= wanted
    return alike & (100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of their joint ``width``-word shingles.

    ``docs`` has ``doc_id`` and ``text``.  Returns, for each row, ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and ``kept`` (whether
    that is the document itself).  Documents without words, and rows without an id, are linked with
    nothing and kept.  Rows that repeat an id count as one document.
    """
    signed = stored(_signatures(docs, width), "near_duplicates")
    same = ["n_shingles", "set_a", "set_b"]
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
            .agg(F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch")))
    sets = stored(sets, "near_duplicates")

    def choose(group: pd.DataFrame) -> pd.DataFrame | None:
        """Members that the sketches pair with another one here."""
        sketches = [s.view("uint64") for s in group["sketch"]]
        maybe = between_blocks(group) & _maybe_alike(sketches, group["n_shingles"].to_numpy(), percent)
        return group.loc[maybe.any(axis=1), ["hub", "one", "other", "own", "node"]] if maybe.any() else None

    def confirm(group: pd.DataFrame) -> pd.DataFrame | None:
        """Links between members whose full sets are alike enough."""
        hashes, counts = shingle_sets(group["text"].tolist(), width, StretchHasher())
        common = common_counts(_split(hashes, counts)).astype("int64")
        linked = between_blocks(group) & (100 * common >= percent * (counts[:, None] + counts - common))
        nodes = group["node"].to_numpy()
        low = lowest_reachable(linked, nodes)
        return pd.DataFrame({"node": nodes, "low": low})[low != nodes]

    sketches = sets.select("node", "n_shingles", "sketch")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where("text is not null")

    def links(placed: DataFrame) -> DataFrame:
        """Confirmed links between members that were placed in the same block."""
        chosen = compare_blocks(placed.join(sketches, "node"), choose, "hub long, one int, other int, own int, node long")
        chosen = stored(chosen, "near_duplicates")
        return compare_blocks(chosen.join(rows_of(texts, chosen), "node"), confirm, "node long, low long")

    shared = shared_keys(_candidate_keys(sets, percent))
    members = stored(hub_members(shared, merge=True), "near_duplicates")
    lows = component_lows(links(dealt_blocks(members)))
    apart = stored(outsider_blocks(members, shared, lows), "near_duplicates")
    if not apart.isEmpty():
        lows = component_lows(lows.unionByName(links(apart)))
    lows = sets.select(*same, "node").join(lows, "node", "left")
    lows = lows.select(*same, F.coalesce("low", "node").alias("low"))
    component = F.when(F.col("n_shingles") > 0, F.col("low")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", *same).join(lows, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
