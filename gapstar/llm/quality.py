"""Cleaning web text line by line, then judging documents by what is left of them.

Every line is held against rules of punctuation, navigation and boilerplate.  Lines that fail are
removed, and a document that loses too much of its text this way is rejected, as are documents that are
very short or repeat themselves.  Everything is made of Spark's own functions: each text is read in
place, nothing is shuffled, and no Python runs.

Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8

#: A document is rejected with fewer words, or with a greater percentage of them in repeated windows.
LEAST_WORDS = 20
MOST_REPEATED = 30

#: The greatest share of its characters, blanks aside, that a good document loses with its failed lines.
MOST_LOST = 0.3

#: Short lines with one of these are page furniture rather than text.
BOILERPLATE = (
    "accept all cookies", "add to cart", "all rights reserved", "click here", "cookie policy", "cookie settings",
    "enable javascript", "follow us on", "forgot your password", "javascript is disabled", "leave a comment",
    "log in", "lorem ipsum", "powered by", "privacy policy", "read more", "share on", "sign in", "sign up",
    "skip to content", "subscribe to our newsletter", "terms and conditions", "terms of service", "terms of use",
    "we use cookies",
)
BOILERPLATE_WORDS = 25

_SENTENCE_END = r"[.!?…。！？।۔։][\p{Pe}\p{Pf}\"'*_]*(\s|$)|[。！？]"
_SEPARATOR = r"(^|\s)([|»«>›•·/\\~]|::|--?>)(?=\s|$)"
_SIGN_RUN = r"[!?#*$%&|<>=_~^]{2,}"
# The last quantifier gives nothing back: a plain one goes a call deeper for every repetition, until the stack is full.
_STUTTER = r"(?<!\S)(\S+)(?:\s+\1(?!\S)){2,}+"
_CAPITALS = r"(?<![\p{L}\p{N}])\p{Lu}{2,}(?![\p{Ll}])"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` mentions it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.when(F.btrim(text, F.lit(BLANKS)) != "", F.split(F.btrim(text, F.lit(BLANKS)), GAP)).otherwise(
        F.array().cast("array<string>"))


def _repeated_words(words: Column, width: int = REPEAT_WORDS) -> Column:
    """How many words lie in windows of ``width`` words that the text holds more than once."""

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(marks: Column) -> Column:
        def twice(mark: Column, k: Column) -> Column:
            return F.coalesce(F.get(marks, k - 1)["hash"] == mark["hash"], F.lit(False)) | F.coalesce(
                F.get(marks, k + 1)["hash"] == mark["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(marks, twice), lambda m: m["at"]))

    def count(hashes: Column) -> Column:
        marks = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      _bind(_bind(F.sort_array(marks), repeated), covered)).otherwise(0)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return _bind(hashed, lambda own: F.when(F.size(own) >= width, _bind(windows(own), count)).otherwise(0)).cast("long")


def _solid(text: Column) -> Column:
    """Characters that are not blanks."""
    return F.length(F.translate(text, BLANKS, "")).cast("long")


def line_fault(line: Column) -> Column:
    """Name of the first rule that a line fails; null for good lines and for blank ones.

    ``boilerplate``: a short line with a phrase of page furniture, or one filled by saying words three times
    and more in a row.  ``navigation``: at least two signs that
    separate menu entries, and one for every eight words or more.  ``punctuation``: few words and no end of
    a sentence, or runs of signs at every fourth word or more, or mostly words in capitals.
    """
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    phrases = F.lit(r"(?i)\b(" + "|".join(BOILERPLATE) + r")\b")

    def judge(words: Column) -> Column:
        separators = F.regexp_count(line, F.lit(_SEPARATOR))
        capitals = F.regexp_count(line, F.lit(_CAPITALS))
        return (F.when(words == 0, F.lit(None).cast("string"))
                .when((words <= BOILERPLATE_WORDS) & F.regexp_like(line, phrases), "boilerplate")
                .when(F.when(F.regexp_like(line, F.lit(r"[|»«>›•·/\\~:]")), (separators >= 2) & (separators * 8 >= words))
                      .otherwise(False), "navigation")
                .when((words < 10) & ~F.regexp_like(line, F.lit(_SENTENCE_END)), "punctuation")
                .when(F.regexp_count(line, F.lit(_SIGN_RUN)) * 4 >= words, "punctuation")
                .when((words >= 5) & (capitals * 2 > words), "punctuation")
                .when(F.regexp_count(line, F.lit(_STUTTER)) * 12 >= words, "boilerplate"))

    return _bind(words, judge)


def cleaned_text(text: Column) -> Column:
    """The text without the lines that fail a rule."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: line_fault(line).isNull()), "\n")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Clean the texts of ``docs`` (doc_id, text) and judge each document.

    Returns, for each row, ``doc_id``; ``n_words``, runs of anything but spaces, tabs and line breaks;
    ``word_chars``, their length; ``n_symbols``, characters out of ``SYMBOLS``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in windows of ``REPEAT_WORDS`` words found
    more than once; ``base_failed``, for short and repetitive documents; ``lost``, the share of characters
    in failed lines; ``kept``; and ``cleaned``, the text of the good lines.  Repeated rows are judged alike,
    other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measured = docs.select(
        "doc_id",
        _bind(_words(text), lambda words: F.struct(F.size(words).cast("long").alias("n"),
                                                   _repeated_words(words).alias("repeated"))).alias("words"),
        _solid(text).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _bind(cleaned_text(text), lambda own: F.struct(own.alias("text"), _solid(own).alias("chars"))).alias("cleaned"),
    )
    failed = (F.col("words.n") < LEAST_WORDS) | (100 * F.col("words.repeated") > MOST_REPEATED * F.col("words.n"))
    lost = F.coalesce(1 - F.try_divide(F.col("cleaned.chars"), F.col("word_chars")), F.lit(0.0))
    return measured.select(
        "doc_id", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"), failed.alias("base_failed"), lost.alias("lost"),
        (~failed & (lost <= MOST_LOST)).alias("kept"), F.col("cleaned.text").alias("cleaned"))
