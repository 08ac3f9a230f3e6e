"""Token counts of texts and of all their prefixes, without encoding anything twice.

A byte pair encoding is valid exactly when every two neighbouring tokens are what merging their own
joined text gives.  So the encoding of a word's prefix is the encoding of a shorter prefix and one
last token that fits it: a dynamic program over a word's prefixes finds the count at each of them.
Counts of words add up along a text, which gives the count at every prefix of the text, how many
tokens it has, and how much of it fits a budget.

Made for vocabularies of lower-cased words with a word-end mark (``tokenizers`` JSON files with NFC,
white space and lower-case normalizers).  Special strings inside a text count as one token, as the
library treats them by default.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gapstar.llm.memo import Memo, chunks, large_cache

_WORD = re.compile(r"\S+")
# Python takes these for white space, the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACED = regex.compile(r"\s+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = (b for b in range(256) if b not in plain)
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}
    return [letters[b] for b in range(256)]


@lru_cache(maxsize=1)
def _second_letters() -> frozenset[str]:
    """Characters that may join the one before them (Unicode NFC) although they are no combining marks."""
    parts = (unicodedata.decomposition(chr(code)).split() for code in range(0x110000))
    joined = {chr(int(own[1], 16)) for own in parts if len(own) == 2 and own[0][0] != "<"}
    return frozenset(joined | {chr(code) for code in [*range(0x1161, 0x1176), *range(0x11A8, 0x11C3)]})


@lru_cache(maxsize=20_000)
def _may_join(letter: str) -> bool:
    """Whether a character may join those before it in NFC."""
    first = unicodedata.normalize("NFD", letter)[0]
    return bool(unicodedata.combining(first)) or first in _second_letters()


#: Letters of a word up to which its cut forms are counted anew, which is faster than going on from within.
_SHORT = 24


class PrefixCounter:
    """Counts tokens at every prefix of words, pieces and texts."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary = set(model["vocab"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.never = len(self.ranks)
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.longest = max(len(token) for token in self.vocabulary)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        specials = [re.escape(t["content"]) for t in spec["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(specials) or r"(?!)")
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}
        self.states: dict[str, tuple[int, str]] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.words = Memo(lambda words: [self._count_word(self._symbols(word)) for word in words])
        self.pieces = Memo(self._count_pieces)

    def _symbols(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)

    def _fits(self, before: str, token: str) -> bool:
        """Whether ``token`` may follow ``before`` (nothing at the start of a word)."""
        if not before:
            return True
        pair = before, token
        fits = self.fitting.get(pair)
        if fits is None:
            if len(self.fitting) > 250_000:
                self.fitting.clear()
            fits = self.fitting[pair] = self._stay_apart(before, token)
        return fits

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether merging the joined text of two tokens gives these two again.

        Undoes the merges that made them, latest first, and looks at the two parts that meet in the
        middle: if these could merge before either became part of something longer, they would.
        """
        left, right, left_until, right_until = before, token, self.never, self.never
        while True:
            rank = self.ranks.get((left, right), self.never)
            if rank < left_until and rank <= right_until and rank < self.never:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made and (not right_made or left_made[0] > right_made[0]):
                left_until, _, left = left_made
            elif right_made:
                right_until, right, _ = right_made
            else:
                return True

    def _open_states(self, word: str) -> list[tuple[int, str]]:
        """For each prefix of ``word`` that more letters follow: its token count and last token."""
        states = [(0, "")]
        if len(self.states) > 200_000:
            self.states.clear()
        for end in range(1, len(word)):
            prefix = word[:end] if end <= 24 else None
            state = self.states.get(prefix)
            if state is None:
                state = self._next_state(states, word, end)
                if prefix:
                    self.states[prefix] = state
            states.append(state)
        return states

    def _next_state(self, states: list[tuple[int, str]], word: str, end: int) -> tuple[int, str]:
        for start in range(max(0, end - self.longest), end):
            token = word[start:end]
            if token in self.vocabulary and self._fits(states[start][1], token):
                return states[start][0] + 1, token
        raise ValueError("the vocabulary lacks a byte")

    def _cut_counter(self, word: str) -> Callable[[int, str], int]:
        """A function for the token count of the first letters of ``word`` with others after them."""
        symbols = self._symbols(word)
        states = self._open_states(symbols)
        ends = [0, *accumulate(len(letter.encode()) for letter in word)]

        def count(letters: int, more: str) -> int:
            end = ends[letters]
            start = max(0, end - self.longest)
            near, tail = states[start:end + 1], symbols[start:end] + (self._symbols(more) if more else "")
            for at in range(len(near), len(tail)):
                near.append(self._next_state(near, tail, at))
            return self._close(near, tail, len(tail))

        return count

    def _close(self, states: list[tuple[int, str]], word: str, end: int) -> int:
        """Token count of the first ``end`` letters taken as a whole word."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + self.end
            if token in self.vocabulary and self._fits(states[start][1], token):
                return states[start][0] + 1
        raise ValueError("the vocabulary lacks a byte")

    def _count_word(self, word: str) -> int:
        if word + self.end in self.vocabulary:
            return 1
        return self._close(self._open_states(word), word, len(word))

    def word_prefixes(self, word: str) -> list[int]:
        """Token count after each character of one word."""
        if word[0] == "'" and len(word) > 1 and word[1].isalpha():  # a cut contraction is a quote and letters
            return [1, *(1 + n for n in self.word_prefixes(word[1:])[:-1]), self._count_word(word)]
        symbols = self._symbols(word)
        states = self._open_states(symbols)
        ends = accumulate(len(letter.encode()) for letter in word)
        return [self._close(states, symbols, end) for end in ends]

    @staticmethod
    def _normal(piece: str) -> str:
        if piece.isascii():
            return piece.lower()
        return "".join(map(str.lower, unicodedata.normalize("NFC", piece)))

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        words = [[word for part in self.special.split(piece) for word in self.split(self._normal(part))]
                 if "<|" in piece else
                 [low] if (low := self._normal(piece)).isalpha() else self.split(low) for piece in pieces]
        self.words.learn({word for own in words for word in own})
        known = self.words
        return [sum([known[word] for word in own]) + (len(self.special.findall(piece)) if "<|" in piece else 0)
                for piece, own in zip(pieces, words)]

    def piece_prefixes(self, piece: str) -> list[int]:
        """Token count after each character of a piece without white space."""
        counts: list[int] = []
        at = before = 0
        for match in self.special.finditer(piece):
            own = self._plain_prefixes(piece[at:match.end() - 1])  # a special string is plain text until it is whole
            counts += [before + n for n in own]
            before += (own[match.start() - at - 1] if match.start() > at else 0) + 1
            counts.append(before)
            at = match.end()
        return counts + [before + n for n in self._plain_prefixes(piece[at:])]

    def _plain_prefixes(self, piece: str) -> list[int]:
        """Token count after each character of a piece without special strings.

        Counts are worked out over the normalised piece.  Where several characters become one, such as
        a letter and its accent, a piece that is cut between them ends in other letters than the whole:
        these go on from the count before them.
        """
        low = self._normal(piece)
        words = self.split(low)
        counts = [0]
        for word in words:
            counts += [counts[-1] + n for n in self.word_prefixes(word)]
        if len(low) == len(piece) and unicodedata.is_normalized("NFC", piece):
            return counts[1:]
        starts = [0, *accumulate(map(len, words))]
        bounds = [*(i for i in range(1, len(piece)) if not _may_join(piece[i])), len(piece)]
        prefixes: list[int] = []
        start = done = at = 0
        within = None
        for end in bounds:
            while starts[at + 1] < done:
                at, within = at + 1, None
            for cut in range(start + 1, end):
                more, first = self._normal(piece[start:cut]), at
                if done - starts[at] <= _SHORT:
                    if at and words[at - 1] == "'":  # may start a contraction
                        first -= 1
                    own = self.split(low[starts[first]:done] + more)
                    prefixes.append(counts[starts[first]] + sum(map(self._count_word, map(self._symbols, own))))
                    continue
                within = within or self._cut_counter(words[at])
                same, *others = self.split(low[done - 2:done] + more)
                prefixes.append(counts[starts[at]] + within(done - starts[at], same[2:])
                                + sum(map(self._count_word, map(self._symbols, others))))
            done += len(self._normal(piece[start:end]))
            prefixes.append(counts[done])
            start = end
        return prefixes

    @staticmethod
    def cut(text: str) -> list[str]:
        return [p for p in _SPACED.split(text) if p] if _SEPARATORS.search(text) else text.split()

    def counts(self, texts: list[str]) -> list[list[int]]:
        """Token count of each piece of each text."""
        cut = [self.cut(text) for text in texts]
        self.pieces.learn(set().union(*cut))
        return [list(map(self.pieces.__getitem__, own)) for own in cut]

    def text_prefixes(self, text: str) -> list[int]:
        """Token count after each character of a text."""
        counts, at, before = [0] * len(text), 0, 0
        for piece in self.cut(text):
            start = text.index(piece, at)
            counts[at:start] = [before] * (start - at)
            at = start + len(piece)
            counts[start:at] = [before + n for n in self.piece_prefixes(piece)]
            before = counts[at - 1]
        counts[at:] = [before] * (len(text) - at)
        return counts

    def fitting_chars(self, text: str, pieces: list[int], budget: int) -> int:
        """Length in code points of the longest prefix whose own count is at most ``budget``."""
        if sum(pieces) <= budget:
            return len(text)
        at = before = 0
        for piece, count in zip(self.cut(text), pieces):
            start = text.index(piece, at)
            if before + count > budget:
                inside = [i for i, n in enumerate(self.piece_prefixes(piece), 1) if before + n <= budget]
                return start + max(inside, default=0)
            at, before = start + len(piece), before + count
        return len(text)


@large_cache
@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def count_column(spark: SparkSession, text: Column, tokenizer_json: str, budget: int) -> Column:
    """Struct of ``n_tokens`` and ``fitting_chars``, the longest prefix within ``budget`` tokens."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for batch in batches:
            rows = [(sum(pieces), counter.fitting_chars(text, pieces, budget))
                    for group in chunks(batch) for text, pieces in zip(group, counter.counts(group))]
            yield pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"], dtype="int64")

    return count(text)


def prefix_counts_column(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """Array whose n-th element is the token count of the text's first n characters."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("array<int>")
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for batch in batches:
            yield pd.Series([counter.text_prefixes(text or "") for text in batch], dtype=object)

    return prefixes(text)
