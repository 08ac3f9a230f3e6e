"""Document fingerprints from Lempel-Ziv phrases: alike texts compress with the same phrases.

A text is parsed into phrases, each one the shortest stretch not seen as a phrase before in that
text.  The phrases are hashed, and the smallest hashes are the fingerprint.  Two fingerprints tell
how large a share of their phrases two texts have in common.

Equal texts have equal fingerprints; a null or empty text has the empty fingerprint, which is like
itself (1.0) and unlike any other (0.0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapstar.llm.hashing import StretchHasher

SIGNATURE_SIZE = 128


def parse(text: str, ends: list[int], seen: set[str]) -> None:
    """Add the phrases of ``text`` after ``ends[-1]`` to ``ends`` and ``seen``.

    A last stretch that is a known phrase already adds nothing.  Every phrase but its last
    character is a phrase too, so the search starts at the length of the phrase before.
    """
    start, size, stop = ends[-1] if ends else 0, 1, len(text)
    while start < stop:
        end = start + size
        if text[start:end] in seen:
            while text[start:end] in seen:
                if end >= stop:
                    return
                end += 1
        else:
            end = end if end < stop else stop
            while end - start > 1 and text[start:end - 1] not in seen:
                end -= 1
        seen.add(text[start:end])
        ends.append(end)
        size, start = end - start, end


def _signature(hasher: StretchHasher, text: str, ends: list[int]) -> np.ndarray:
    if not ends:
        return np.zeros(0, "uint32")
    stops = np.array(ends)
    codes = np.frombuffer(text[:ends[-1]].encode("utf-32-le"), "uint32")
    hashes = (hasher(codes, np.append(0, stops[:-1]), stops) >> np.uint64(32)).astype("uint32")
    if len(hashes) > 4 * SIGNATURE_SIZE:
        hashes = np.partition(hashes, 2 * SIGNATURE_SIZE)[:2 * SIGNATURE_SIZE]
    return np.unique(hashes)[:SIGNATURE_SIZE]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common phrases among all phrases of two texts, from their signatures."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    both = np.sort(np.concatenate([one, other]))
    first = np.append(True, both[1:] != both[:-1])
    last = np.flatnonzero(first)[SIGNATURE_SIZE:SIGNATURE_SIZE + 1]
    both = both[:last[0]] if len(last) else both
    distinct = int(first[:len(both)].sum())
    return (len(both) - distinct) / distinct


def _as_text(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of a text column, as hexadecimal text."""

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = StretchHasher()
        for batch in batches:
            out = []
            for text in batch:
                ends: list[int] = []
                parse(text or "", ends, set())
                out.append(_as_text(_signature(hasher, text or "", ends)))
            yield pd.Series(out, dtype=object)

    return fingerprint(text)


# --- how fingerprints react to an edit -----------------------------------------

RESPONSE_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")

DOCUMENTS_PER_RANGE = 2_000
MOST_RANGES = 10_000


def _response(hasher: StretchHasher, text: str, following: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The digest of a text's edited form, and the signatures of both."""
    kept = len(text) - len(text) // 2
    edited = text[:kept] + following[:len(text) // 2]
    ends: list[int] = []
    seen: set[str] = set()
    parse(text[:kept], ends, seen)  # both forms start alike
    edited_ends = ends.copy()
    parse(edited, edited_ends, seen.copy())
    parse(text, ends, seen)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return digest, _signature(hasher, text, ends), _signature(hasher, edited, edited_ends)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row's text with that of the next row, within blocks; a lent row only ends a block.

    A document's result waits for the signature of the next one, so a row is never parsed twice but
    for the lent ones.
    """
    columns = [field.split()[0] for field in RESPONSE_SCHEMA.split(", ")]
    hasher, before, waiting = StretchHasher(), None, None
    for batch in batches:
        rows = []

        def settle(own: np.ndarray) -> None:
            if waiting:
                doc_id, n_chars, digest, mine, changed = waiting
                rows.append((doc_id, n_chars, digest, _as_text(mine), _as_text(changed),
                             likeness(mine, changed), likeness(mine, own)))

        for block, lent, doc_id, text in zip(*(batch[c].tolist() for c in ("block", "lent", "doc_id", "text"))):
            if before and before[0] == block:
                digest, mine, changed = _response(hasher, before[2], text)
                settle(mine)
                waiting = before[1], len(before[2]), digest, mine, changed
            if lent:
                ends: list[int] = []
                parse(text, ends, set())
                settle(_signature(hasher, text, ends))
                before = waiting = None
            else:
                before = block, doc_id, text
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "n_chars": "int64"})


def edit_response(docs: DataFrame) -> DataFrame:
    """Compare each document with an edited form of itself and with the next document.

    The edited text has its last half (rounded down) replaced by as many characters from the start
    of the next document, or all of it.  Documents are taken by descending ``doc_id``, ids that are
    null last; the first document follows the last.  A null text counts as empty.

    Texts move once: they are dealt out by ranges of ids, and the first document of each range is
    also sent to the range before, whose last document it follows.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    total, highest = docs.agg(F.count("*"), F.max("place")).first()
    ranges = min(MOST_RANGES, total // DOCUMENTS_PER_RANGE + 1)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.select(F.percentile_approx("place", shares, 10 * ranges)).first()[0] if shares else []
    firsts = np.unique([*(cuts or []), highest or 0]).astype("int64")

    @F.pandas_udf("array<struct<block: int, lent: boolean>>")
    def blocks_of(places: pd.Series) -> pd.Series:
        """The range of each id, and the range before if the id is the first of its own."""
        own = np.searchsorted(firsts, places)
        return pd.Series([
            [{"block": i, "lent": False}] + [{"block": (i + 1) % len(firsts), "lent": True}] * first
            for i, first in zip(own.tolist(), (firsts[own] == places).tolist())
        ], dtype=object)

    dealt = (docs.withColumn("to", F.explode(blocks_of("place")))
             .select("to.block", "to.lent", "place", "doc_id", "text"))
    if len(firsts) > 1:
        dealt = dealt.repartitionByRange(len(firsts), "block")
    else:
        dealt = dealt.coalesce(1)
    return (dealt.sortWithinPartitions("block", "lent", F.desc("place"), F.xxhash64("text"))
            .select("block", "lent", "doc_id", "text").mapInPandas(_compare, RESPONSE_SCHEMA))
