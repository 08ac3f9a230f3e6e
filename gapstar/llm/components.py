"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, written to the checkpoint folder, and a summary that tells them apart."""
    links = links.where("node <> low").distinct().checkpoint()
    summary = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
    return links, tuple(summary)


def component_lows(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, low); a component's smallest has no row.

    ``links`` has columns ``node`` and ``low``, in either order of size, repeats allowed.  Each turn
    ties every node's larger neighbours, then its smaller ones, to the smallest neighbour, which
    keeps components and flattens them to stars in a few turns.  Only minima are gathered per node,
    so a node with any number of links is spread over tasks.
    """
    links, before = _stored(links.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")))
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        # a node that is itself the larger end keeps its own link to its smallest neighbour
        larger = larger.unionByName(least.select("node", F.col("least").alias("low"))).where("node <> low").distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links, after = _stored(smaller.unionByName(least.select("node", F.col("least").alias("low"))))
        if after == before:
            return links
        before = after
