"""Mixing sources, languages and topics to target weights by iterative proportional fitting.

Tokens are summed for each combination of categories that occurs.  The sums are scaled to the targets of one
column after the other until all hold together, and each combination's scale is the probability with
which its documents are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapstar.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from gapstar.llm.hashing import StretchHasher
from gapstar.llm.memo import chunks, large_cache
from gapstar.llm.shingles import word_hashes
from gapstar.llm.storage import stored

TOPICS = 8

Targets = dict[str, dict[str | None, float]]


@large_cache
@lru_cache(maxsize=1)
def _encoding(ranks_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})


def tokens_and_topic(spark: SparkSession, text: Column, ranks_file: bytes) -> Column:
    """Struct of ``n_tokens``, as byte-level BPE gives them, and ``topic``, a number that texts with like long words share.

    Each long word votes by its hash; the signs of the sums name one of ``TOPICS`` sectors.  Null
    and empty texts have no tokens and the topic 0.
    """
    shared = spark.sparkContext.broadcast(ranks_file)
    bits = np.arange(TOPICS.bit_length() - 1, dtype="uint64")

    @F.pandas_udf("n_tokens long, topic string")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, encode = StretchHasher(), _encoding(shared.value).encode_ordinary
        for batch in batches:
            tokens, topics = [], []
            for texts in chunks(batch):
                words, sizes, counts = word_hashes(texts, hasher)
                votes = ((words[:, None] >> bits) & np.uint64(1)).astype("int64") * 2 - 1
                sums = np.zeros((len(texts), len(bits)), "int64")
                np.add.at(sums, np.repeat(np.arange(len(texts)), counts), votes * (sizes > 5)[:, None])
                tokens += [len(encode(text)) for text in texts]
                topics += ((sums > 0) << bits.astype("int64")).sum(axis=1).astype(str).tolist()
            yield pd.DataFrame({"n_tokens": tokens, "topic": topics})

    return measure(text)


def tempered_targets(sums: DataFrame, tokens: str, columns: list[str], power: float = 0.5) -> Targets:
    """Targets that lift small categories: token shares to the given power, as shares again.

    Every value of each column gets a target of its own, null too.
    """
    targets = {}
    for column in columns:
        counts = sums.groupBy(column).agg(F.sum(tokens).cast("double")).collect()
        lifted = {value: (count or 0.0) ** power for value, count in counts}
        whole = sum(lifted.values()) or 1.0
        targets[column] = {value: weight / whole for value, weight in lifted.items()}
    return targets


def rake(tokens: np.ndarray, places: list[np.ndarray], shares: list[np.ndarray], budget: float,
         turns: int = 1_000) -> np.ndarray:
    """Sampling probability of each cell of ``tokens``.

    For every target column, ``places`` has the category of each cell and ``shares`` the target
    share of each category.  Expected samples add up to ``budget`` of all tokens, split by the
    targets of every column.  What a category or cell cannot give, because all it has is sampled,
    the others give in proportion to their targets.  Only categories with target 0 give nothing,
    even if the budget is missed by that.
    """
    wanted = budget * tokens.sum()
    goals = [_goals(np.bincount(place, tokens, len(share)).astype(float), share, wanted)
             for place, share in zip(places, shares)]
    chances = np.full(len(tokens), float(budget))
    for _ in range(turns):
        before = chances
        for place, goal in zip(places, goals):
            chances = np.minimum(chances * _factors(tokens, chances, place, goal)[place], 1)
        if (tokens * np.abs(chances - before)).max(initial=0) <= 1e-9 * max(wanted, 1):
            break
    # columns whose targets contradict each other miss them, but the total is met all the same
    everything = np.zeros(len(tokens), "int64")
    while True:
        before = chances
        chances = np.minimum(chances * _factors(tokens, chances, everything, np.array([wanted]))[everything], 1)
        if (tokens * np.abs(chances - before)).max(initial=0) <= 1e-9 * max(wanted, 1):
            return np.where(tokens > 0, chances, 0)


def _goals(held: np.ndarray, share: np.ndarray, wanted: float) -> np.ndarray:
    """Tokens wanted of each category: by its share, but no more than it has."""
    share = np.where(held > 0, share, 0.0)
    full = np.zeros(len(held), bool)
    while True:
        rest = np.where(full, 0, share)
        goal = np.where(full, held, max(0.0, wanted - held[full].sum()) * rest / max(rest.sum(), 1e-300))
        over = ~full & (goal > held)
        if not over.any():
            return goal
        full |= over


def _factors(tokens: np.ndarray, chances: np.ndarray, place: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """What to multiply each category's chances with, so that its samples come to ``goal``.

    Cells that are sampled whole stay so and the others make up the rest, unless the whole ones
    alone are too much.
    """
    whole = np.bincount(place, tokens * (chances >= 1), len(goal)).astype(float)
    others = np.bincount(place, tokens * chances * (chances < 1), len(goal)).astype(float)
    rest = (others > 0) & (goal > whole)
    part = np.where(rest, others, whole + others)
    return np.divide(np.where(rest, goal - whole, goal), part, out=np.ones_like(part), where=part > 0)


def with_probability(docs: DataFrame, sums: DataFrame, tokens: str, targets: Targets, budget: float = 0.5) -> DataFrame:
    """``docs`` with the ``probability`` of belonging to a sample that meets ``targets``.

    ``sums`` holds the target columns and token counts of all documents, or sums of these.
    ``targets`` maps columns to shares of their values; values that are not listed form one more
    category with the share that is left.  What reaches the driver is one sum for each combination
    of values that occurs; the probabilities are joined to the documents.
    """
    names = {column: f"__mixing_{i}" for i, column in enumerate(targets)}
    cells = sums.groupBy(*[F.col(column).alias(name) for column, name in names.items()])
    cells = cells.agg(F.coalesce(F.sum(tokens).cast("double"), F.lit(0.0)).alias("probability")).toArrow()
    places, shares = [], []
    for (column, name), own in zip(names.items(), targets.values()):
        coded = cells[name].combine_chunks().dictionary_encode(null_encoding="encode")
        number = {value: i for i, value in enumerate(own)}
        numbers = np.array([number.get(value, len(own)) for value in coded.dictionary.to_pylist()], "int64")
        places.append(numbers[coded.indices.to_numpy()])
        shares.append(np.array([*own.values(), max(0.0, 1 - sum(own.values()))]))
    chances = rake(cells["probability"].to_numpy(), places, shares, budget)
    cells = cells.set_column(len(names), "probability", pa.array(chances))
    chances = stored(docs.sparkSession.createDataFrame(cells), "mixing_probabilities")
    same = [docs[column].eqNullSafe(chances[name]) for column, name in names.items()]
    return docs.join(chances, reduce(and_, same), "left").drop(*names.values())


def drawn(probability: Column, *identity: Column, seed: int = 5) -> Column:
    """Whether a row with this identity is in the sample; the same rows give the same sample."""
    return F.pmod(F.xxhash64(*identity, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40) < probability
