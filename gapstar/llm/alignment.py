"""Aligning the tokens of two tokenizers, and counting which of their tokens share text.

Every text is cut by both tokenizers.  Two tokens are linked where they share bytes; how often two ids are
linked in the whole corpus tells how well they match.  Counting that needs every link of every document,
sorted by id pair, and each document wants the counts of its own pairs back.  So the links are spilled:

1. Tasks gather the links of many documents and write them as sorted, zstandard-compressed runs, one for
   each of ``PARTS`` ranges of ids of the second tokenizer.
2. The pairs of the runs of a range are merged through a heap and counted.  A range is dealt to several
   tasks as it grows, so frequent ids are no burden; their sums are added up.
3. Runs meet the counts of their range again, in the order of the second tokenizer's ids, which gives the
   best count of each such id, and add up what each document gets.

The first tokenizer is a byte-level BPE (``tokenizers`` JSON file), the second one a ``sentencepiece`` model with
byte fallback, which puts a space before each text; the first one gets that space, too.  Special strings
inside texts are ordinary text.  Null and empty texts have no tokens, nor have those that the second
tokenizer changes, so that its tokens don't spell them.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapstar.llm.byte_bpe import SPLIT_PATTERN
from gapstar.llm.memo import chunks, large_cache
from gapstar.llm.storage import stored
from gapstar.llm.token_counts import byte_letters

#: Ranges of ids, links held in a task before they are spilled, and spills whose runs one task merges.
PARTS, SPILL_LINKS, SPILLS_PER_TASK = 8, 4_000_000, 32

_ID_BITS, _PLACE_BITS = 18, 24
_PLACES = (1 << _PLACE_BITS) - 1
_IDS = (1 << _ID_BITS) - 1

_DOCUMENT = [("spill", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
             ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())]
_RUN = [("part", pa.int32()), ("pairs", pa.binary()), ("links", pa.binary())]
_SCHEMA = pa.schema(_DOCUMENT + _RUN)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, each in as few bytes as its largest one needs, compressed."""
    parts = []
    for column in columns:
        kind = np.min_scalar_type(int(column.max(initial=0)))
        planes = column.astype(kind).view("uint8").reshape(-1, kind.itemsize).T
        parts += [np.array([kind.itemsize, len(column)], "int64").tobytes(), planes.tobytes()]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(packed: bytes) -> list[np.ndarray]:
    """The columns that ``pack`` was given, as unsigned numbers."""
    raw, at, columns = zstandard.ZstdDecompressor().decompress(packed), 0, []
    while at < len(raw):
        width, count = np.frombuffer(raw, "int64", 2, at)
        planes = np.frombuffer(raw, "uint8", width * count, at + 16).reshape(width, count)
        columns.append(np.ascontiguousarray(planes.T).view(f"uint{8 * width}").ravel())
        at += 16 + int(width * count)
    return columns


class Aligner:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_bpe_json: bytes, piece_model: bytes):
        spec = json.loads(byte_bpe_json)
        special = {token["content"] for token in spec["added_tokens"]}
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        # ids follow the order of merges, so they serve as ranks
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.second.get_piece_size())
        self.spelt = [bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i)
                      else self.second.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, "int64")
        self.first_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.second_sizes = np.array([len(piece) for piece in self.spelt])
        self.first_names = np.array([[f"{i},", f"{i}|"] for i in range(len(self.first_sizes))], object)
        self.second_names = np.array([[f"{i},", f"{i};"] for i in pieces], object)

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by both tokenizers; none for texts that the second one doesn't spell."""
        second = [ids if text and b"".join(map(self.spelt.__getitem__, ids)) == b" " + text.encode() else []
                  for text, ids in zip(texts, self.second.encode(texts, num_threads=1))]
        return [self.first.encode_ordinary(" " + text) if ids else [] for text, ids in zip(texts, second)], second

    def align(self, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
        """Measures of each text; and text number, first and second id of each link, in text order."""
        tokens = self.tokens(texts)
        counts = [np.array([len(ids) for ids in own]) for own in tokens]
        a, b = (np.fromiter(chain.from_iterable(own), "int64", n.sum()) for own, n in zip(tokens, counts))
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        text_ends = np.append(0, ends_a)[np.cumsum(counts[0])]
        cuts_a, cuts_b = np.zeros((2, text_ends.max(initial=0) + 1), bool)
        cuts_a[ends_a], cuts_b[ends_b] = True, True
        shared = cuts_a & cuts_b
        ends = np.flatnonzero(cuts_a | cuts_b)  # where the bytes shared by two tokens end
        own = np.searchsorted(text_ends, ends)
        links = a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]
        groups = np.flatnonzero(shared)
        order = np.argsort(np.concatenate([2 * np.searchsorted(groups, ends_a), 2 * np.searchsorted(groups, ends_b) + 1]),
                           kind="stable")
        names = np.concatenate([self.first_names[a, shared[ends_a].astype(int)],
                                self.second_names[b, shared[ends_b].astype(int)]])[order].tolist()
        stops = np.cumsum(counts[0] + counts[1]).tolist()
        measures = pd.DataFrame({
            "n_a": counts[0], "n_b": counts[1],
            "n_groups": np.bincount(np.searchsorted(text_ends, groups), minlength=len(texts)),
            "n_links": np.bincount(own, minlength=len(texts)),
            "groups": ["".join(names[start:stop])[:-1] for start, stop in zip([0, *stops], stops)],
        })
        return measures, own, *links


@large_cache
@lru_cache(maxsize=1)
def _aligner(byte_bpe_json: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_bpe_json, piece_model)


def _rows(columns: dict, count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _runs(spill: int, links: list[np.ndarray]) -> pa.RecordBatch:
    """Sorted runs of one spill, one for each range of second ids.

    ``pairs`` has the steps from pair to pair, links and documents of each; ``links`` the document of each
    pair and document that are linked, and how often.
    """
    found, times = np.unique(np.concatenate(links), return_counts=True)
    pair, place = found >> _PLACE_BITS, found & _PLACES
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    totals = np.add.reduceat(times, starts) if len(starts) else times
    documents = np.diff(starts, append=len(pair))
    codes = pair[starts]
    cuts = np.searchsorted(codes >> (2 * _ID_BITS), np.arange(PARTS + 1))
    bounds = np.append(starts, len(pair))[cuts]
    parts = [part for part in range(PARTS) if cuts[part] < cuts[part + 1]]
    pairs = [pack(np.diff(codes[a:b], prepend=0), totals[a:b], documents[a:b])
             for a, b in ((cuts[p], cuts[p + 1]) for p in parts)]
    own = [pack(place[a:b], times[a:b]) for a, b in ((bounds[p], bounds[p + 1]) for p in parts)]
    return _rows({"spill": [spill] * len(parts), "part": parts, "pairs": pairs, "links": own}, len(parts))


def _spill(batches: Iterable[pa.RecordBatch], aligner: Aligner, most: int) -> Iterator[pa.RecordBatch]:
    """Rows of documents, and of runs whenever ``most`` links are held."""
    spill, place, links, held = secrets.randbits(62), 0, [], 0
    for batch in batches:
        ids, at = batch["doc_id"], 0
        for texts in chunks(batch["text"].to_pylist()):
            measures, own, a, b = aligner.align(texts)
            places = place + np.arange(len(texts))
            code = (b % PARTS << _ID_BITS | b) << _ID_BITS | a
            links.append(code << _PLACE_BITS | places[own])
            columns = {name: measures[name].to_numpy() for name in measures}
            yield _rows({"spill": np.full(len(texts), spill), "place": places, "doc_id": ids.slice(at, len(texts)), **columns},
                        len(texts))
            at, place, held = at + len(texts), place + len(texts), held + len(own)
            if held >= most or place > _PLACES // 2:
                yield _runs(spill, links)
                spill, place, links, held = secrets.randbits(62), 0, [], 0
    if links:
        yield _runs(spill, links)


def _count_pairs(runs: pd.DataFrame) -> pd.DataFrame:
    """Links of each id pair in some runs of a range, merged through a heap."""

    def steps(packed: bytes) -> Iterator[tuple[int, int]]:
        codes, totals, _ = unpack(packed)
        return zip(np.cumsum(codes, dtype="int64").tolist(), totals.tolist())

    merged = groupby(merge(*map(steps, runs["pairs"])), key=itemgetter(0))
    counts = np.array([(pair, sum(n for _, n in own)) for pair, own in merged], "int64").reshape(-1, 2)
    return pd.DataFrame({"part": runs["part"].iat[0], "pair": counts[:, 0], "n": counts[:, 1]})


def _contributions(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """What the links of each document in some runs of a range add to its measures."""
    counts = counts.sort_values("pair")
    pairs, n, best = (counts[name].to_numpy() for name in ("pair", "n", "best"))
    found = [pd.DataFrame({"spill": [], "place": [], "n_best": [], "count_sum": []}, dtype="int64")]
    for spill, packed, links in zip(runs["spill"], runs["pairs"], runs["links"]):
        codes, _, documents = unpack(packed)
        place, times = unpack(links)
        at = np.repeat(np.searchsorted(pairs, np.cumsum(codes, dtype="int64")), documents)
        times = times.astype("int64")
        sums = np.zeros((2, int(place.max()) + 1), "int64")
        np.add.at(sums[0], place, times * best[at])
        np.add.at(sums[1], place, times * n[at])
        own = np.flatnonzero(sums[1])
        found.append(pd.DataFrame({"spill": spill, "place": own, "n_best": sums[0, own], "count_sum": sums[1, own]}))
    return pd.concat(found, ignore_index=True)


def align_tokens(docs: DataFrame, byte_bpe_json: bytes, piece_model: bytes, digest: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers in each text of ``docs`` (doc_id, text).

    Returns, for each row, ``doc_id``; ``n_a`` and ``n_b``, tokens by the first and the second tokenizer;
    ``n_groups``, how many stretches both cut the text into; ``n_links``, pairs of tokens that share bytes;
    ``n_best``, links than which none is more frequent for the second tokenizer's id; ``count_sum``, the sum of
    the links' counts; and ``groups``, the ids in each stretch as ``a1,a2|b1;a3|b2``.  With ``digest``, groups are
    given as their SHA-256, as they take more room than the texts.  Rows that repeat an id are aligned and
    counted one by one.  Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_bpe_json, piece_model))
    most = SPILL_LINKS

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _spill(batches, _aligner(*shared.value), most)

    schema = ("spill long, place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "part int, pairs binary, links binary")
    spilled = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(spill, schema)
    if digest:
        hashed = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise(F.col("groups"))
        spilled = spilled.withColumn("groups", hashed)
    spilled = stored(spilled, "token_alignment")
    measured = spilled.where("place is not null").drop("part", "pairs", "links")
    runs = spilled.where("part is not null").select("spill", "part", "pairs", "links")
    lanes = max(1, -(-runs.select("spill").distinct().count() // SPILLS_PER_TASK))
    runs = runs.withColumn("lane", F.pmod(F.xxhash64("spill"), F.lit(lanes)).cast("int"))
    counts = (runs.select("part", "lane", "pairs").groupBy("part", "lane").applyInPandas(_count_pairs, "part int, pair long, n long")
              .groupBy("part", "pair").agg(F.sum("n").alias("n")))
    of_second = Window.partitionBy("part", F.shiftright("pair", _ID_BITS))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(of_second)), "token_alignment")
    for_lanes = counts.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    added = (runs.groupBy("part", "lane").cogroup(for_lanes.groupBy("part", "lane"))
             .applyInPandas(_contributions, "spill long, place long, n_best long, count_sum long")
             .groupBy("spill", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    none = F.lit(0).cast("long")
    return measured.join(added, ["spill", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups")
