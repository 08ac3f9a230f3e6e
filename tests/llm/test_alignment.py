"""Token alignment, against a plain comparison of both libraries' tokens."""

import os
from collections import Counter
from random import Random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapstar.llm import alignment
from gapstar.llm.byte_bpe import read_vocabulary
from gapstar.llm.token_counts import byte_letters

NAMES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def libraries():
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in NAMES)
    tokenizer = Tokenizer.from_file(first)
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=second)


def spans(libraries, text):
    """(id, start, end) of each token by both libraries; nothing if either doesn't spell the text."""
    if not text:
        return [], []
    tokenizer, pieces = libraries
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = []
    for ids, spell in ((tokenizer.encode(" " + text, add_special_tokens=False).ids,
                        lambda i: bytes(letters[c] for c in tokenizer.id_to_token(i))),
                       (pieces.encode(text), lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace("▁", " ").encode())):
        at, own, joined = 0, [], b""
        for i in ids:
            joined += spell(i)
            own.append((i, at, len(joined)))
            at = len(joined)
        if joined != (" " + text).encode():
            return [], []
        found.append(own)
    return found


@pytest.mark.parametrize("spill_links, spills_per_task", [(4_000_000, 32), (40, 2)])
def test_alignment_equals_plain_comparison(spark, libraries, monkeypatch, spill_links, spills_per_task):
    monkeypatch.setattr(alignment, "SPILLS_PER_TASK", spills_per_task)
    monkeypatch.setattr(alignment, "SPILL_LINKS", spill_links)
    random = Random(1)
    words = "the river, mill's straße été 一二三 123 <|endoftext|> <s> á \t \n  😀 ½ x y".split(" ") + ["unbelievable"]
    texts = [None, "", " ", "a▁b", "a", "the the the", "\x00 <0x41>", *(" ".join(random.choices(words, k=k)) for k in (3, 30, 900))]
    rows = [(i % 9, text, "x", 7) for i, text in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, part int")
    tokens = {text: spans(libraries, text) for text in texts}
    links = {text: [(a, b) for a, start, end in first for b, other, last in second if start < last and other < end]
             for text, (first, second) in tokens.items()}
    counts = Counter(pair for _, text, *_ in rows for pair in links[text])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    wanted = []
    for doc_id, text, *_ in rows:
        first, second = tokens[text]
        ends = {end for *_, end in first} & {end for *_, end in second}
        groups, start = [], 0
        for end in sorted(ends):
            groups.append("|".join(",".join(str(i) for i, a, b in own if start <= a and b <= end) for own in (first, second)))
            start = end
        wanted.append((doc_id, len(first), len(second), len(ends), len(links[text]),
                       sum(counts[pair] == best[pair[1]] for pair in links[text]),
                       sum(counts[pair] for pair in links[text]), ";".join(groups)))
    vocabularies = [read_vocabulary(name) for name in NAMES]
    found = alignment.align_tokens(docs, *vocabularies)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert alignment.align_tokens(docs.limit(0), *vocabularies).count() == 0
    digests = alignment.align_tokens(docs.where(F.col("text") == "a"), *vocabularies, digest=True)
    assert {len(row.groups) for row in digests.collect()} == {64}


def test_packed_columns_are_read_back():
    columns = [np.arange(300), np.array([], "int64"), np.array([0, 1 << 40]), np.array([5])]
    assert [c.tolist() for c in alignment.unpack(alignment.pack(*columns))] == [c.tolist() for c in columns]
