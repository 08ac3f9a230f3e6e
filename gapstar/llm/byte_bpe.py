"""Byte-level BPE: encoding texts to token ids and decoding ids to bytes, with DuckDB inside each task.

Spark spreads the documents; each Python worker holds the merge table in an in-memory DuckDB.  A
recursive query contracts all new words of a batch at once: one row per token position joins the
merge table, each word's leftmost pair of lowest rank is contracted, and this repeats until no
pair is left to merge.  Decoding joins ids with the vocabulary and aggregates the bytes in order.

The query keeps the rows of every turn, about half the square of a word's bytes.  Words of more than
``LONG_WORD`` bytes are therefore contracted one by one over a heap of their pairs, in the same order.

Null and empty texts give no ids, null or empty id lists give empty bytes.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gapstar.llm.memo import Memo, chunks, large_cache

#: How a text is cut into words before any merge; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for Python's faster module, which tells letters and digits apart in other ways:
# texts with characters outside these ranges are left to the exact one.
_UNUSUAL = re.compile("[^\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u02ff\u2010-\u205e]")
_split_usual = re.compile(
    r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall

# A token of a word: where it starts (pos) and ends (after), its id (tok), the id that follows
# (nxt, -1 at the end) and the rank of merging the two.  The best pair of a word is the lowest
# (rank, pos), packed into one number with the place where its right token starts.  A contraction
# drops the left token's row and widens the right one's; the row before learns its new neighbour.
CONTRACT_WORDS_SQL = """
with recursive step(word, pos, after, tok, nxt, rank, turn) as (
  select s.word, s.pos, s.pos + 1, s.tok, s.nxt, m.rank, 0
  from start s left join merges m on m.pair = s.tok::bigint * 16777216 + s.nxt
  union all
  select c.word, c.pos, c.after, c.tok, c.nxt, m.rank, c.turn + 1
  from (
    select s.word, s.after, s.turn,
           case when s.pos = b.gap then b.left_pos else s.pos end as pos,
           case when s.pos = b.gap then b.merged else s.tok end as tok,
           case when s.after = b.left_pos then b.merged else s.nxt end as nxt
    from step s join (
      select word, (best // 1099511627776)::int as merged,
             (best // 1048576 % 1048576)::int as left_pos, (best % 1048576)::int as gap
      from (select word, min(rank::ubigint * 1099511627776 + pos::ubigint * 1048576 + after::ubigint) as best
            from step where rank is not null group by word)
    ) b using (word)
    where s.pos <> b.left_pos
  ) c left join merges m on m.pair = c.tok::bigint * 16777216 + c.nxt
)
select word, pos, tok from step join (select word, max(turn) as turn from step group by word) using (word, turn)
order by word, pos
"""

# Bytes travel as one character each, 256 code points up, because text can be aggregated in order.
DECODE_IDS_SQL = """
select string_agg(v.bytes, '' order by place) from ids join vocabulary v using (tok)
"""

#: Bytes of the longest word that the query contracts, and rows that it may keep for one group of words.
LONG_WORD = 256
_ROWS = 1_000_000

#: Tokens that are decoded together.
_DECODED = 1_000_000


class _Coder:
    """The vocabulary in DuckDB, and the words this worker has met."""

    def __init__(self, vocabulary: tuple[bytes, bytes]):
        self.ranks = read_ranks(vocabulary[0])
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        pairs = np.frombuffer(vocabulary[1], "int64").reshape(-1, 2)
        merges = pd.DataFrame({"pair": pairs[:, 0], "rank": pairs[:, 1].astype("int32")})
        vocabulary = pd.DataFrame({
            "tok": np.array(list(self.ranks.values()), "int32"),
            "bytes": ["".join(chr(256 + b) for b in token) for token in self.ranks],
        })
        self.merges = dict(pairs.tolist())
        self.db.execute("create table merges as select * from merges")
        self.db.execute("create table vocabulary as select * from vocabulary")
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], "int32")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = Memo(self._contract)
        self.sizes = np.zeros(max(self.ranks.values()) + 1, "int64")
        self.sizes[list(self.ranks.values())] = list(map(len, self.ranks))

    def _contract(self, words: list[str]) -> list[bytes]:
        raw = [word.encode() for word in words]
        sizes = np.array([len(word) for word in raw])
        group = np.cumsum(sizes * (sizes + 1) // 2) // _ROWS
        firsts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist()]
        out: list[bytes] = []
        for first, stop in zip(firsts, [*firsts[1:], len(raw)]):
            size = sizes[first:stop]
            tok = self.byte_ids[np.frombuffer(b"".join(raw[first:stop]), "uint8")]
            ends = np.cumsum(size)
            nxt = np.append(tok[1:], -1).astype("int32")
            nxt[ends - 1] = -1
            start = pd.DataFrame({
                "word": np.repeat(np.arange(len(size), dtype="int32"), size),
                "pos": (np.arange(len(tok)) - np.repeat(ends - size, size)).astype("int32"),
                "tok": tok, "nxt": nxt,
            })
            self.db.register("start", start)
            done = self.db.execute(CONTRACT_WORDS_SQL).fetchnumpy()
            ids, counts = done["tok"].astype("int32"), np.bincount(done["word"], minlength=len(size))
            stops = (np.cumsum(counts) * 4).tolist()
            packed = ids.tobytes()
            out += [packed[a:b] for a, b in zip([0, *stops], stops)]
        return out

    def _contract_long(self, word: str) -> bytes:
        """Ids of one word of any length: the leftmost pair of lowest rank first, from a heap."""
        tok = array("i", self.byte_ids[np.frombuffer(word.encode(), "uint8")].tobytes())
        size = len(tok)
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        rank_of = self.merges.get
        ranks = (rank_of(left * 16777216 + right) for left, right in zip(tok, tok[1:]))
        heap = [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            gone = after[pos]
            # the pair may have changed since it was put on the heap
            if tok[pos] < 0 or gone == size or rank_of(tok[pos] * 16777216 + tok[gone]) != rank:
                continue
            tok[pos], tok[gone] = rank, -1
            after[pos] = right = after[gone]
            if right < size:
                before[right] = pos
                if (new := rank_of(rank * 16777216 + tok[right])) is not None:
                    heappush(heap, new * size + pos)
            left = before[pos]
            if left >= 0 and (new := rank_of(tok[left] * 16777216 + rank)) is not None:
                heappush(heap, new * size + left)
        ids = np.frombuffer(tok, "int32")
        return ids[ids >= 0].tobytes()

    def _words(self, text: str) -> list[str]:
        return self.split(text) if _UNUSUAL.search(text) else _split_usual(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; texts of one call are worked on together."""
        cut = [self._words(text) for text in texts]
        new = set().union(*cut)
        # long words are seldom met again and would fill the memory
        long = {word: self._contract_long(word) for word in new if len(word) * 4 > LONG_WORD and len(word.encode()) > LONG_WORD}
        self.words.learn(new.difference(long))
        known = (lambda word: long.get(word) or self.words[word]) if long else self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), "int32") for words in cut]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Bytes of each id list; an id outside the vocabulary is an error."""
        tok = np.asarray(ids.flatten())
        if len(tok) and not 0 <= tok.min() <= tok.max() < len(self.sizes):
            raise ValueError("a token id is not in the vocabulary")
        parts = []
        for first in range(0, len(tok), _DECODED):
            part = tok[first:first + _DECODED]
            self.db.register("ids", pd.DataFrame({"place": np.arange(len(part), dtype="int32"), "tok": part}))
            text = self.db.execute(DECODE_IDS_SQL).fetchall()[0][0]
            parts.append((np.frombuffer(text.encode("utf-16-le"), "uint16") - 256).astype("uint8").tobytes())
        raw = b"".join(parts)
        ends = np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))
        stops = np.append(0, np.cumsum(self.sizes[tok]))[ends].tolist()
        return [raw[a:b] for a, b in zip([0, *stops], stops)]


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    tokens = dict(line.split() for line in ranks_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in tokens.items()}


@lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> tuple[bytes, bytes]:
    """A rank file and the merges that follow from it, ready to be sent to the executors."""
    return ranks_file, np.array(list(_merge_pairs(read_ranks(ranks_file))), "int64").tobytes()


def _merge_pairs(ranks: dict[bytes, int]) -> Iterator[tuple[int, int]]:
    """The pair of tokens that makes up each longer token, as (packed pair, rank)."""
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            at = pairs.index(min(pairs))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            yield ranks[parts[0]] * 16777216 + ranks[parts[1]], rank


@large_cache
@lru_cache(maxsize=1)
def _coder(vocabulary: tuple[bytes, bytes]) -> _Coder:
    return _Coder(vocabulary)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_column(spark: SparkSession, text: Column, ranks_file: bytes) -> Column:
    """Token ids (array of int) of a text column; null and empty texts give an empty array.

    ``ranks_file`` is the content of a rank file: base64 token and rank on each line.  It is a
    fixed vocabulary of about a megabyte, sent once to each executor.
    """
    shared = spark.sparkContext.broadcast(vocabulary(ranks_file))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(shared.value)
        for batch in batches:
            yield pd.Series([ids for group in chunks(batch) for ids in coder.encode(group)], dtype=object)

    return encode(text)


def decode_column(spark: SparkSession, ids: Column, ranks_file: bytes) -> Column:
    """The bytes that token ids stand for; null and empty lists give empty bytes."""
    shared = spark.sparkContext.broadcast(vocabulary(ranks_file))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared.value)
        for batch in batches:
            parts = [coder.decode(batch.slice(first, 200)) for first in range(0, len(batch), 200)]
            yield pa.array([text for part in parts for text in part], pa.binary())

    return decode(ids)


def round_trip_column(spark: SparkSession, text: Column, ranks_file: bytes) -> Column:
    """Struct of ``ids`` and ``decoded``: a text's token ids and the bytes that these decode to.

    The same as encoding and then decoding, with one vocabulary in memory instead of two.
    """
    shared = spark.sparkContext.broadcast(vocabulary(ranks_file))
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared.value)
        for batch in batches:
            # each group is passed on at once: a batch of results is several times as large as its texts
            for texts in chunks(scalar.as_py() for scalar in batch):
                ids = pa.array(coder.encode(texts), pa.list_(pa.int32()))
                yield pa.StructArray.from_arrays([ids, pa.array(coder.decode(ids), pa.binary())], fields=list(kind))

    return round_trip(text)
