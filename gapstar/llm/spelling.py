"""Grouping spelling variants: words that are one letter away from a much more frequent one.

A word's letters are counted by groups of letters.  The counts, one after the other, are the word's path in
a trie, so its leaves hold words with the same counts.  Inserting a letter adds one to one count; replacing one
also takes one from another count, or leaves all as they are.  So the words one letter away from a given
one are found by a depth-first search that may take one count too many and, after that, one too few.
Words in the leaves that it reaches are compared letter by letter.

The trie is cut into subtrees of bounded size below its first levels.  Each word is sent to the subtrees that
its search can reach, and searches them there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapstar.llm.hashing import mix
from gapstar.llm.storage import stored

RUN = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 5, 3

#: A form is at least so many times as frequent as its variants.
RATIO = 2

#: Groups of letters, one for each level of the trie; all other letters make up the last level.
GROUPS = ("e", "t", "n", "i", "a", "o", "r", "s", "h", "dl", "cu", "gm", "fpw", "bvy", "jkqxz")
LEVELS = len(GROUPS) + 1

#: Words in one subtree, and words that search it at a time.
SUBTREE_WORDS, BLOCK = 20_000, 10_000

_GROUP = np.full(256, LEVELS - 1, "int64")
for _level, _letters in enumerate(GROUPS):
    _GROUP[list(_letters.encode())] = _level
_WIDE = 40


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every word of the texts of ``docs`` (doc_id, text), repeats included.

    Words are runs of Latin letters, with A-Z in lower case.  Null and empty texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group each word has."""
    codes = np.frombuffer("".join(words).encode("latin-1"), "uint8")
    own = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(own * LEVELS + _GROUP[codes], minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def _subtrees(counts: np.ndarray) -> np.ndarray:
    """Numbers of the subtrees whose first levels have these counts; a shared number does no harm."""
    factors = mix(np.arange(1, counts.shape[-1] + 1, dtype="uint64")) | np.uint64(1)
    return mix((counts.astype("uint64") * factors).sum(axis=-1, dtype="uint64")).view("int64")


def _send(words: DataFrame, depth: int, search: bool) -> DataFrame:
    """Each word in its own subtree; with ``search``, also in the others that its search can reach."""
    steps = [np.zeros(depth, "int64")]
    if search:
        one = np.eye(depth, dtype="int64")
        steps += [*one, *(one[i] - one[j] for i in range(depth) for j in range(i + 1, depth))]
    steps = np.array(steps).reshape(-1, depth)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = letter_counts(batch["word"].tolist())[:, None, :depth] + steps
            row, step = np.nonzero((counts >= 0).all(axis=2))
            sent = batch.iloc[row]
            yield pd.DataFrame({"subtree": _subtrees(counts[row, step]), "word": sent["word"].to_numpy(),
                                "n": sent["n"].to_numpy(), "home": step == 0})

    return words.select("word", "n").mapInPandas(send, "subtree long, word string, n long, home boolean")


class Trie:
    """Paths of letter counts; ``search`` gives the leaves in reach."""

    def __init__(self, counts: np.ndarray):
        self.base = int(counts.max(initial=0)) + 2
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.levels, node = [], np.zeros(len(counts), "int64")
        for level in range(LEVELS):
            children, node = np.unique(node * self.base + counts[:, level], return_inverse=True)
            self.levels.append(children)
        self.starts = np.searchsorted(node, np.arange(len(self.levels[-1]) + 1))

    def search(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of ``counts``, leaf, and what was spent to get there: nothing, a surplus, or a deficit, too."""
        row = np.arange(len(counts))
        node, spent = np.zeros((2, len(counts)), "int64")
        for level, children in enumerate(self.levels):
            count = np.minimum(counts[row, level], self.base)  # larger counts are nobody's
            more, less = np.flatnonzero(spent == 0), np.flatnonzero((spent == 1) & (count > 0))
            step = np.concatenate([count, count[more] + 1, count[less] - 1])
            rows = np.concatenate([np.arange(len(row)), more, less])
            after = np.concatenate([spent, np.ones(len(more), "int64"), np.full(len(less), 2)])
            code = node[rows] * self.base + step
            place = np.minimum(np.searchsorted(children, code), len(children) - 1)
            found = (children[place] == code) & (step < self.base)
            row, node, spent = row[rows[found]], place[found], after[found]
        return row, node, spent


def one_letter_apart(word: str, other: str) -> bool:
    """Whether ``other`` is ``word`` with one letter replaced or inserted."""
    if word == other or not 0 <= len(other) - len(word) <= 1:
        return False
    same = next((i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(word))
    return word[same + (len(word) == len(other)):] == other[same + 1:]


def _letters(words: list[str]) -> np.ndarray:
    """Letters of each word, padded; only the first ones of long words."""
    return np.array([word[:_WIDE].encode("latin-1") for word in words], f"S{_WIDE + 1}").view("uint8").reshape(-1, _WIDE + 1)


def near_pairs(words: list[str], home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are one letter apart, each pair once.

    Looks for every word among those at ``home`` here, which it makes the trie of.
    """
    own = np.flatnonzero(home)
    if not len(own):
        return own, own
    counts = letter_counts(words)
    trie, letters, sizes = Trie(counts[own]), _letters(words), np.array([len(word) for word in words])
    own = own[trie.order]
    pairs = [np.zeros((2, 0), "int64")]
    for first in range(0, len(words), BLOCK):
        row, leaf, spent = trie.search(counts[first:first + BLOCK])
        for some in np.array_split(np.arange(len(row)), 1 + len(row) // 50_000):
            held = trie.starts[leaf[some] + 1] - trie.starts[leaf[some]]
            a = np.repeat(first + row[some], held)
            at = np.arange(len(a)) - np.repeat(np.cumsum(held) - held, held)
            b = own[np.repeat(trie.starts[leaf[some]], held) + at]
            ordered = (np.repeat(spent[some], held) > 0) | (a < b)
            a, b = a[ordered], b[ordered]
            longer = sizes[b] > sizes[a]
            near = np.zeros(len(a), bool)
            x, y = letters[a], letters[b]
            near[~longer] = (x[~longer] != y[~longer]).sum(axis=1) == 1
            x, y = x[longer], y[longer]
            # the part before the new letter agrees in place, the part after it one place further on
            before = (x[:, :-1] != y[:, :-1]).argmax(axis=1)
            after = _WIDE - 1 - (x[:, :-1] != y[:, 1:])[:, ::-1].argmax(axis=1)
            near[longer] = (after < before) | (x[:, :-1] == y[:, 1:]).all(axis=1)
            for i in np.flatnonzero(sizes[b] >= _WIDE):
                near[i] = one_letter_apart(words[a[i]], words[b[i]])
            pairs.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(pairs, axis=1))


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Both words of each pair found in one subtree, each with the other one."""
    if not group["home"].any():
        group = group.iloc[:0]
    words, n = group["word"].to_numpy(), group["n"].to_numpy()
    a, b = near_pairs(words.tolist(), group["home"].to_numpy())
    a, b = np.append(a, b), np.append(b, a)
    return pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the last of the forms that follow one another."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(roots.join(further, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "spelling")
        if jumped.where("moved").isEmpty():
            return jumped.select("word", "root")
        roots = jumped.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings of the words that ``words`` (word) lists, one row for each time they occur.

    Takes words of at least ``LEAST_LENGTH`` Latin letters that occur at least ``LEAST_COUNT`` times.  Returns, for
    each, ``word``; ``form``, the most frequent word that differs by one inserted, deleted or replaced letter (of
    equals, the first in code-point order), if it is at least ``RATIO`` times as frequent, else null; ``root``, the
    last form that is reached from form to form, or the word itself; ``n``, how often it occurs; ``n_near``, how
    many words are one letter away; and ``form_n``, how often the form occurs.  Null words are left out.
    """
    counted = (words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= LEAST_COUNT))
    counted = stored(counted, "spelling")
    for depth in range(3, LEVELS + 1):
        sizes = _send(counted, depth, search=False).groupBy("subtree").count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= SUBTREE_WORDS:
            break
    found = (_send(counted, depth, search=True).groupBy("subtree")
             .applyInPandas(_search, "word string, near string, near_n long")
             .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top")))
    top = F.when(-F.col("top.n") >= RATIO * F.col("n"), F.col("top"))
    found = stored(counted.join(found, "word", "left").select(
        "word", top["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-top["n"]).alias("form_n")), "spelling")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
