"""Language identification with a small convolutional network over bytes.

Filters of several widths run over the UTF-8 bytes of fixed-length windows, the strongest response
of each filter in a window is kept, and a softmax over these gives the language.  A text's language
comes from all its windows together, so every byte of a long text counts.

The network learns from every window of every labelled text.  A bounded sample of stretches only gives it
a start; from there each task learns from its own rows, and the mean of what the tasks learnt is the model.
Texts that are null or have no letter get the language ``und`` with score 0.
"""

from __future__ import annotations

import copy
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapstar.llm.memo import free_memory

UNDETERMINED = "und"

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16

#: Unseen texts that it takes to tell which scores are usual.
LEAST_HELD_OUT = 50

#: Texts whose scores are counted together are this close to each other.
SCORE_STEP = 0.001

#: Groups in which the tasks' parameters are summed up before they meet.
_SUMS = 16

_LETTER = regex.compile(r"\p{L}")
_BLOCK = 256


@dataclass
class LanguageModel:
    """Languages, one table of responses per filter position and byte, and the softmax layer.

    The softmax may have one more class, noise, which takes from the score of the languages.
    """

    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each window, and where it is."""
        tops, places = [], []
        for table in self.filters:
            span = windows.shape[1] - len(table) + 1
            response = table[0].take(windows[:, :span], axis=0)
            for offset in range(1, len(table)):
                response += table[offset].take(windows[:, offset:offset + span], axis=0)
            places.append(response.argmax(axis=1))
            tops.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(tops, axis=1), np.concatenate(places, axis=1)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages for each window."""
        blocks = []
        for first in range(0, len(windows), _BLOCK):
            block = windows[first:first + _BLOCK]
            tops = []
            for table in self.filters:
                span = WINDOW - len(table) + 1
                response = table[0].take(block[:, :span], axis=0)
                for offset in range(1, len(table)):
                    response += table[offset].take(block[:, offset:offset + span], axis=0)
                tops.append(response.max(axis=1))
            blocks.append(np.maximum(np.concatenate(tops, axis=1), 0) @ self.weights + self.bias)
        return _log_softmax(np.concatenate(blocks))

    def shares(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each language for texts with ``counts`` windows each, from the windows' scores."""
        totals = np.add.reduceat(scores, np.cumsum(counts) - counts) / counts[:, None]
        return np.exp(_log_softmax(totals))[:, :len(self.languages)]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.languages:
            return out
        for rows in _row_groups(texts):
            cut = [windows_of(texts[i]) for i in rows]
            counts = np.array([len(windows) for windows in cut])
            for i, share in zip(rows, self.shares(self.scores(np.concatenate(cut)), counts)):
                out[i] = self.languages[int(share.argmax())], float(min(1.0, share.max()))
        return out


def _row_groups(texts: list[str | None], chars: int = 1_000_000) -> Iterator[list[int]]:
    """Indices of the texts that have a letter, in groups of about ``chars`` characters."""
    rows, size = [], 0
    for i, text in enumerate(texts):
        if text and _LETTER.search(text):
            rows.append(i)
            size += len(text)
            if size >= chars:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def windows_of(text: str) -> np.ndarray:
    """All windows of a text's bytes; the last one ends with the text, a short text is padded."""
    raw = np.frombuffer(text.encode(), "uint8")
    if len(raw) <= WINDOW:
        return np.pad(raw, (0, WINDOW - len(raw)))[None]
    whole = len(raw) // WINDOW * WINDOW
    windows = raw[:whole].reshape(-1, WINDOW)
    return windows if whole == len(raw) else np.concatenate([windows, raw[None, -WINDOW:]])


class _Learner:
    """Fits a model's parameters, in place, by Adam."""

    def __init__(self, model: LanguageModel, rate: float):
        self.model, self.rate, self.step = model, rate, 0
        self.values = [*model.filters, model.weights, model.bias]
        self.means, self.squares = [np.zeros_like(v) for v in self.values], [np.zeros_like(v) for v in self.values]

    def learn(self, windows: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Take one step; returns the windows' scores before it."""
        self.step += 1
        slopes, scores = _slopes(self.model, windows, target, weight)
        for value, slope, mean, square in zip(self.values, slopes, self.means, self.squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= self.rate * (mean / (1 - 0.9 ** self.step)) / (np.sqrt(square / (1 - 0.99 ** self.step)) + 1e-6)
        return scores


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, seed: int = 7,
          noise: Sequence[str] = (), languages: list[str] | None = None) -> LanguageModel:
    """Train on short texts by Adam; each is seen at a new length every epoch.

    The model knows ``languages``, or those of ``labels``.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels)) if languages is None else languages
    target = np.append(np.searchsorted(languages, labels), np.full(len(noise), len(languages))).astype(int)
    raw = [text.encode()[:WINDOW] for text in [*texts, *noise]]
    model = LanguageModel(
        languages,
        [random.normal(0, 0.1, (width, 256, FILTERS)).astype("float32") for width in WIDTHS],
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages) + bool(noise))).astype("float32"),
        np.zeros(len(languages) + bool(noise), "float32"),
    )
    learner = _Learner(model, rate=0.01)
    for _ in range(epochs):
        order = random.permutation(len(raw))
        for first in range(0, len(order), batch):
            rows = order[first:first + batch]
            lengths = random.integers(24, WINDOW + 1, len(rows))
            windows = np.zeros((len(rows), WINDOW), "uint8")
            for i, (row, length) in enumerate(zip(rows, lengths)):
                part = np.frombuffer(raw[row][:length], "uint8")
                windows[i, :len(part)] = part
            learner.learn(windows, target[rows], np.ones(len(rows)))
    return model


def _slopes(model: LanguageModel, windows: np.ndarray, target: np.ndarray,
            weight: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradient of the weighted mean cross-entropy, and the windows' scores.

    Only the strongest place of each filter passes the gradient on.
    """
    tops, places = model.pooled(windows)
    active = np.maximum(tops, 0)
    scores = _log_softmax(active @ model.weights + model.bias)
    error = np.exp(scores)
    error[np.arange(len(target)), target] -= 1
    error *= (weight / weight.sum()).astype("float32")[:, None]
    back = (error @ model.weights.T) * (tops > 0)
    slopes = []
    rows, columns = np.arange(len(windows))[:, None], np.arange(FILTERS)[None]
    for i, table in enumerate(model.filters):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        slope = np.zeros_like(table)
        for offset in range(len(table)):
            np.add.at(slope[offset], (windows[rows, places[:, own] + offset], columns), back[:, own])
        slopes.append(slope)
    return [*slopes, active.T @ error, error.sum(axis=0)], scores


def fit(labelled: DataFrame, per_language: int = 1_500) -> LanguageModel:
    """Train on all texts of ``labelled`` (text, lang), each language with equal weight.

    About ``per_language`` texts of each language give the model its start.  Rows without text or language
    are left out.  Without any labelled text the model takes all texts for ``und``.
    """
    known, counts = _known(labelled, per_language, most=1.0)
    return _teach(_begin(known, counts, per_language), known, counts)[0]


def fit_with_least_score(labelled: DataFrame, per_language: int = 1_500) -> tuple[LanguageModel, float]:
    """A model that also knows noise, and the score below which a text is in no language.

    The score comes from all texts that did not give the model its start, a tenth at least; each is judged just
    before the model learns from it.  It is half of what all but one in 200 of them reach.  With fewer than
    ``LEAST_HELD_OUT`` such texts it is 0.
    """
    known, counts = _known(labelled, per_language, most=0.9)
    model, scores = _teach(_begin(known, counts, per_language, noisy=True), known, counts)
    if scores.sum() < LEAST_HELD_OUT:
        return model, 0.0
    return model, float(np.searchsorted(np.cumsum(scores), 0.005 * scores.sum(), "right")) * SCORE_STEP / 2


def _teach(start: LanguageModel, known: DataFrame, counts: dict[str, int]) -> tuple[LanguageModel, np.ndarray]:
    """Let a model learn from all windows of all texts, once.

    Each task starts from the same model.  Every text counts alike within its language, and every language
    alike; noise, if the model knows it, counts like one language.  Also returns how many of the texts that are
    not ``started`` had which score, in steps of ``SCORE_STEP``, before the task learnt from them.
    """
    seen = np.zeros(int(1 / SCORE_STEP) + 1, "int64")
    if not counts:
        return start, seen
    weights = {lang: 1 / n for lang, n in counts.items()}
    noisy = start.weights.shape[1] > len(start.languages)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_memory()
        part = TaskContext.get().partitionId()
        random = np.random.default_rng(part)
        learner = _Learner(copy.deepcopy(start), rate=0.001)
        noise = np.concatenate([windows_of(text) for text in _noise(512, seed=part)]) if noisy else None
        total, scores = 0.0, np.zeros_like(seen)
        for batch in batches:
            batch = batch.iloc[random.permutation(len(batch))]
            texts, langs, started = batch["text"].tolist(), batch["lang"].to_numpy(), batch["started"].to_numpy()
            for rows in _row_groups(texts):
                cut = [windows_of(texts[i]) for i in rows]
                sizes = np.array([len(windows) for windows in cut])
                target = np.repeat(np.searchsorted(start.languages, langs[rows].astype(str)), sizes)
                weight = np.repeat([weights[lang] for lang in langs[rows]] / sizes, sizes)
                found = _lesson(learner, np.concatenate(cut), target, weight, noise, random)
                shares = learner.model.shares(found, sizes).max(axis=1)[~started[rows]]
                scores += np.bincount((shares / SCORE_STEP).astype(int).clip(0, len(seen) - 1), minlength=len(seen))
                total += weight.sum()
        if total:
            values = np.concatenate([value.ravel() for value in learner.values]).astype("float64") * total
            yield pd.DataFrame({"part": [part % _SUMS], "total": [total], "values": [values], "scores": [scores]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": group["part"].iloc[:1], "total": [group["total"].sum()],
                             "values": [np.sum(group["values"].tolist(), axis=0)], "scores": [np.sum(group["scores"].tolist(), axis=0)]})

    schema = "part int, total double, values array<double>, scores array<long>"
    learnt = known.mapInPandas(learn, schema).groupBy("part").applyInPandas(add, schema).orderBy("part").collect()
    if not learnt:
        return start, seen
    mean = np.sum([row["values"] for row in learnt], axis=0) / sum(row["total"] for row in learnt)
    model = copy.deepcopy(start)
    values = [*model.filters, model.weights, model.bias]
    for value, own in zip(values, np.split(mean, np.cumsum([value.size for value in values])[:-1])):
        value[...] = own.reshape(value.shape)
    return model, np.sum([row["scores"] for row in learnt], axis=0)


def _lesson(learner: _Learner, windows: np.ndarray, target: np.ndarray, weight: np.ndarray, noise: np.ndarray | None,
            random: np.random.Generator) -> np.ndarray:
    """Learn from windows in the given order, with some noise among them; returns their scores before that."""
    found = []
    for first in range(0, len(windows), _BLOCK):
        own = slice(first, first + _BLOCK)
        block, aim, share = windows[own], target[own], weight[own]
        if noise is not None:
            extra = noise[random.integers(0, len(noise), _BLOCK // 16)]
            languages = len(learner.model.languages)
            block, aim = np.concatenate([block, extra]), np.append(aim, np.full(len(extra), languages))
            share = np.append(share, np.full(len(extra), share.sum() / languages / len(extra)))
        found.append(learner.learn(block, aim, share)[:len(windows[own])])
    return np.concatenate(found)


def _noise(count: int, seed: int = 11) -> list[str]:
    """Made-up texts of digits, signs and blanks with few letters, or of letters in no order."""
    random = np.random.default_rng(seed)
    signs, letters = list("0123456789" * 2 + " " * 8 + string.punctuation), list(string.ascii_letters)
    texts = []
    for i in range(count):
        few = random.random(WINDOW) < (random.random() * 0.3 if i % 3 else 0.8)
        texts.append("".join(np.where(few, random.choice(letters, WINDOW), random.choice(signs, WINDOW))))
    return texts


def _known(labelled: DataFrame, per_language: int, most: float) -> tuple[DataFrame, dict[str, int]]:
    """The rows that have both text and language, and how many there are of each language.

    Adds whether the text gives the model its start: about ``per_language`` of each language do, drawn by a
    hash of the text, but no more than the share ``most``.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return known.withColumn("started", F.lit(False)), counts
    draw = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(most, per_language / n))])
    return known.withColumn("started", draw < share[F.col("lang")]), counts


def _begin(known: DataFrame, counts: dict[str, int], per_language: int, noisy: bool = False) -> LanguageModel:
    """A model that has learnt from one stretch from anywhere in each ``started`` text."""
    at = F.pmod(F.xxhash64("text", F.lit(2)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    parts = (known.where("started").select("lang", F.col("text").substr(at.cast("int"), F.lit(WINDOW)).alias("part"))
             .distinct().orderBy("lang", "part").limit(2 * per_language * max(1, len(counts))).toPandas())
    noise = _noise(max(1, len(parts) // max(1, len(counts)))) if noisy else ()
    return train(parts["part"].tolist(), parts["lang"].tolist(), noise=noise, languages=sorted(counts))


def language_column(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) predicted from the whole text alone.

    Each text is judged once, however often a query mentions the column.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        free_memory()
        for batch in batches:
            yield pd.DataFrame(model.predict(batch.tolist()), columns=["lang", "score"])

    return predict.asNondeterministic()(text)
