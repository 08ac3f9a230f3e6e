"""Line rules and document measures, against a plain count and known lines."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gapstar.llm import quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_count(spark):
    random = Random(5)
    texts = [None, "", " \n\t ", "one", " ", "a b\n\na b\n a b\n", "😀 # é|", "x " * 30, "tail  \x0b", "a b a"]
    for size in [7, 8, 9, 40, 300, 3000]:
        texts += ["".join(random.choice(["a", "b", "cd", "é"][:kinds]) + random.choice("  \n\t") for _ in range(size))
                  for kinds in (1, 2, 4)]
    texts.append(" ".join(f"w{i}" for i in range(40_000)) + " w1 w2 w3 w4 w5 w6 w7 w8 w9")
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, n_words int")
    found = quality.judge_documents(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        own = measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == own
        assert row.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert not (row.kept and row.base_failed)
    assert quality.judge_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("line, fault", [
    ("The river rose in the night.", None), ("", None), ("  ", None), ("“Was it cold?” she asked", None), ("Was it cold", "punctuation"),
    ("This line was cut off in the middle, and yet it is prose that is worth", None), ("全部都在这里。", None),
    ("Home | News | About us", "navigation"), ("Home » Garden » Tools for every day", "navigation"),
    ("We use cookies. Accept all cookies?", "boilerplate"), ("Signing up was easy, and I read moreover a lot.", None),
    ("Chapter One", "punctuation"), ("BUY IT NOW AND SAVE A LOT OF MONEY.", "punctuation"),
    ("Wow!! so!! great!! and!! cheap!! for all.", "punctuation"), ("spam spam spam spam, eggs and spam spam spam.", "boilerplate"),
    ("See https://example.com/a/b for the NATO report of 1999.", None),
])
def test_line_faults(spark, line, fault):
    found, = spark.createDataFrame([(line,)], "line string").select(quality.line_fault(F.col("line"))).first()
    assert found == fault


def test_line_of_one_word_repeated_many_times(spark):
    text = "spam " * 200_000
    found, = quality.judge_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (found.n_words, found.n_repeat_words, found.kept) == (200_000, 200_000, False)


def test_documents_lose_failed_lines_and_go_if_little_is_left(spark):
    prose = "The old mill stood by the river for many years, and nobody knew who had built it."
    other = "In spring the water carried ice past the wheel, which turned slowly and with much noise."
    menu = "Home | News | Sport | Weather | Travel | Culture | Money | Health | Science | Video | Radio | Shop"
    rows = [(1, f"{prose}\nRead more\n{other}"), (2, f"{prose}\n{menu}\nHelp | {other[:30]} | {other[30:]} | About")]
    good, bad = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert good.kept and good.cleaned == f"{prose}\n{other}"
    assert not bad.kept and not bad.base_failed and bad.cleaned == prose
