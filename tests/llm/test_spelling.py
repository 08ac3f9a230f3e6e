"""Spelling variants, against a comparison of all words with each other."""

from collections import Counter
from random import Random

import pytest

from gapstar.llm import spelling


def edits(word, other):
    """Levenshtein distance."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(word, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


@pytest.mark.parametrize("subtree_words", [20_000, 3])
def test_variants_equal_plain_comparison(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    random = Random(3)
    words = ["river", "rivér", "ÀÉÎÕÜ".lower(), "ÀÉÎÕÜ", "aaaaa", "aaaaaa", "aaaaaaa", "x" * 38, "x" * 39, "x" * 40, "x" * 41,
             "x" * 60 + "y" + "x" * 60, "x" * 60 + "z" + "x" * 60, "x" * 121, "x" * 120]
    for _ in range(60):  # made-up words and misspellings of them
        word = "".join(random.choices("enrtoß", k=random.randint(4, 8)))
        words.append(word)
        for _ in range(3):
            at = random.randrange(len(word))
            words.append(word[:at] + random.choice(["", "é", "k", word[at] * 2]) + word[at + 1:])
    listed = [word for word in words for _ in range(random.choice([2, 3, 5, 9, 20, 50]))] + [None]
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in listed], "word string, n int")).collect()
    counts = {word: n for word, n in Counter(listed).items() if word and len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if edits(word, other) == 1] for word in counts}
    tops = {word: min(own, key=lambda w: (-counts[w], w)) for word, own in near.items() if own}
    forms = {word: top for word, top in tops.items() if counts[top] >= 2 * counts[word]}
    assert len(found) == len(counts)
    for row in found:
        form, root = forms.get(row.word), row.word
        while root in forms:
            root = forms[root]
        assert tuple(row) == (row.word, form, root, counts[row.word], len(near[row.word]), counts.get(form))


def test_words_of_texts(spark):
    texts = [(1, "Über-ÉTÉ don't x2y × 一a"), (2, None), (3, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert [row.word for row in spelling.words_of(docs).collect()] == ["Über", "ÉtÉ", "don", "t", "x", "y", "×", "a"]
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0))).count() == 0
