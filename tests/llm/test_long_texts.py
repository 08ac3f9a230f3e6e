"""Very long texts without blanks, and the same results whatever is worked on at a time."""

import random
import time
import unicodedata

import pytest

from gapstar.llm import byte_bpe, jobs, licenses, personal_data
from gapstar.llm.token_counts import PrefixCounter


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(byte_bpe.read_vocabulary(jobs.WORD_BPE).decode())


def test_prefix_counts_equal_counts_of_the_prefixes(counter):
    some = random.Random(4)
    letters = [*"abrestvle'!?1", "́", "̧", "゙", "か", "は", "ᄒ", "ᅡ", "ᆫ", "İ", "é", "'re", "漢",
               "<|endoftext|>", "<|endof", "ে", "া", "̈́"]
    for lead in ("", "!?" * 20, "restée" * 8):
        for _ in range(150):
            piece = lead + "".join(some.choice(letters) for _ in range(some.randint(1, 14)))
            assert counter.piece_prefixes(piece) == [sum(map(sum, counter.counts([piece[:end]]))) for end in range(1, len(piece) + 1)]


def test_long_word_with_separate_accents(counter):
    some = random.Random(1)
    word = unicodedata.normalize("NFD", "".join(some.choice("がぎぐげござかきくけこ日本語") for _ in range(12_000)))
    started = time.monotonic()
    counts = counter.piece_prefixes(word)
    assert time.monotonic() - started < 60
    assert len(counts) == len(word) and counts[-1] == sum(counter.counts([word])[0])


def test_spans_do_not_depend_on_blocks(monkeypatch):
    some = random.Random(2)
    field = personal_data.trained_field()
    parts = ["12", "345", "+39 012", "a1@b.example", "1.2.3.4", "555-1234", "(123)", "password=", "x9", "(", "_"]
    texts = [" ".join(some.choice(parts) for _ in range(200)) for _ in range(20)]
    whole = [personal_data.find_spans(field, text) for text in texts]
    monkeypatch.setattr(personal_data, "BLOCK", 16)
    assert [personal_data.find_spans(field, text) for text in texts] == whole
    assert any(len(spans) > len(base) for base, spans in whole)


@pytest.mark.parametrize("text, name", [("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
                                        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
                                        ("Photo: licensed under CC BY-SA 2.5.", "CC-BY-SA-2.5")])
def test_identifier_lines_and_versions(text, name):
    assert [found for _, _, found, *_ in licenses.find_notices(text)] == [name]
