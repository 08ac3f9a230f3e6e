"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to a few numbers, eight of which name a point of the E8 lattice.  Vectors
in one cell, or in cells that they are close to, are compared by cosine in double precision.  With
the default tables about 97 of 100 pairs at cosine 0.9 are found, and all but a few in ten thousand
from 0.95 on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapstar.llm.components import component_lows
from gapstar.llm.groups import (between_blocks, common_counts, compare_blocks, hub_members, lowest_reachable,
                                paired_blocks, shared_keys)
from gapstar.llm.lattice import LatticeHash
from gapstar.llm.storage import stored

TABLES, BLOCKS, PROBES, CELL = 8, 2, 12, 1.4


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype("float64")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tables: dict[int, LatticeHash] = {}
    for batch in batches:
        for size, group in batch.groupby(batch["embedding"].map(len)):
            hasher = tables.setdefault(size, LatticeHash(size, TABLES, BLOCKS, PROBES, CELL))
            for first in range(0, len(group), 1_000):
                part = group.iloc[first:first + 1_000]
                keys = hasher(_units(part["embedding"])) + np.uint64(size)
                yield pd.DataFrame({"key": keys.ravel().view("int64"), "node": part["node"].repeat(keys.shape[1])})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns, for each row, ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is the vector itself).  Vectors that are null, empty, zero
    or hold null or non-finite components link with nothing and are kept, as are rows without an
    id.  Vectors of different lengths are never linked.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.withColumn("vector", F.when(sound, F.col("embedding")))
    classes = (vectors.where("vector is not null").groupBy(F.col("vector").alias("embedding"))
               .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    classes = stored(classes, "near_duplicate_vectors")
    keys = classes.select("node", "embedding").mapInPandas(_cell_keys, "key long, node long").distinct()
    members = stored(hub_members(shared_keys(keys)), "near_duplicate_vectors")
    hubs = members.groupBy("node").agg(F.collect_list("hub").alias("hubs"))  # at most one for each cell looked up

    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        sizes = group["embedding"].map(len).to_numpy()
        if (sizes != sizes[0]).any():
            group = group[sizes == sizes[group["node"].to_numpy().argmin()]]
        units, nodes = _units(group["embedding"]), group["node"].to_numpy()
        linked = between_blocks(group) & (units @ units.T >= cosine)
        rows = np.flatnonzero(linked.any(axis=1))
        if not len(rows):
            return None
        linked, nodes = linked[np.ix_(rows, rows)], nodes[rows]
        # two vectors may meet at several hubs; they count at the smallest
        earlier = [h[h < group["hub"].iat[0]] for h in group["hubs"].iloc[rows]]
        counted = linked & (common_counts(earlier) == 0)
        links = counted @ group["copies"].to_numpy()[rows]
        return pd.DataFrame({"node": nodes, "low": lowest_reachable(linked, nodes), "links": links})

    rows = paired_blocks(members).join(classes.join(hubs, "node"), "node")
    found = stored(compare_blocks(rows, compare, "node long, low long, links long"), "near_duplicate_vectors")
    lows = component_lows(found.select("node", "low"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "node", "left").join(lows, "node", "left")
               .select(F.col("embedding").alias("vector"), F.coalesce("low", "node").alias("low"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (vectors.join(classes, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("low", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
