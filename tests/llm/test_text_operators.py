"""Operators that look at each text by itself, against libraries, brute force and known answers."""

import base64
import hashlib
import re
import textwrap
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapstar.llm import byte_bpe, fingerprints, language, licenses, personal_data, token_counts
from gapstar.llm.hashing import StretchHasher

TEXTS = [None, "", " ", "a", "a  b\n \nc ", "We've 123 ½ ²x 一二三", "don't <|endoftext|> stop", "\x1c a\x1f b",
         "é é ΑΣ İx", "word " * 3000, "x" * 400, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts beside columns whose names clash with those the operators use inside."""
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, found string")


def test_byte_bpe_equals_library_and_decodes(spark, docs):
    raw = byte_bpe.read_vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = docs.select("text", byte_bpe.encode_column(spark, F.col("text"), raw).alias("own"))
    coded = coded.select("text", "own", byte_bpe.decode_column(spark, F.col("own"), raw).alias("decoded"))
    for text, ids, decoded in coded.collect():
        assert ids == library.encode_ordinary(text or "")
        assert bytes(decoded).decode() == (text or "")
    both = docs.limit(0).select(byte_bpe.round_trip_column(spark, F.col("text"), raw).alias("coded"))
    assert both.count() == 0


def test_byte_bpe_of_long_words():
    raw = byte_bpe.read_vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe._coder(byte_bpe.vocabulary(raw))
    random = Random(2)
    texts = ["".join(random.choices(letters, k=size)) for size in (60, 250, 257, 20_000)
             for letters in ("etaoinshr", "ab", "x", "éß一二a", " \n", "=-_", "0123")]
    texts.append("".join(random.choices("etaoinshrdlu", k=(1 << 20) + 1)))
    ids = coder.encode(texts)
    assert [own.tolist() for own in ids[:-1]] == [library.encode_ordinary(text) for text in texts[:-1]]
    assert coder.decode(pa.array(ids, pa.list_(pa.int32()))) == [text.encode() for text in texts]


def test_token_counts_at_every_prefix(spark, docs):
    raw = byte_bpe.read_vocabulary("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(raw)

    def count(text):
        return len(library.encode(text or "", add_special_tokens=False).ids)

    counts = token_counts.count_column(spark, F.col("text"), raw, 20)
    for text, own in docs.select("text", counts.alias("own")).collect():
        assert own.n_tokens == count(text)
        assert count((text or "")[:own.fitting_chars]) <= 20
    short = docs.where("text is null or length(text) < 60")
    prefixes = short.select("text", token_counts.prefix_counts_column(spark, F.col("text"), raw).alias("own"))
    for text, own in prefixes.collect():
        assert own == [count(text[:end]) for end in range(1, len(text or "") + 1)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.mark.parametrize("text", ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "1.2.3.256 01.002.3.4", "4111 1111 1111 1111",
                                  "+1 (212) 555-0100 ", "x@y @a.b a@b..c", "+12 +1234567890123456", ""])
def test_rule_spans_equal_patterns(text):
    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15}[kind]

    wanted = [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m.group())]
    assert personal_data.base_spans(text) == sorted(wanted, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_personal_data_is_redacted_and_other_text_stays(spark):
    # invented addresses, numbers and passwords
    pairs = [("write to ann.12@mail.example.com today", "write to <EMAIL> today"),
             ("use password=5ad0749aeeb4fff3e7 here", "use password=<SECRET> here"),
             ("call (212) 555-0100 or +1 (212) 555-0100", "call <PHONE> or <PHONE>"),
             ("version 3.0 of 2024-05-01, page 12", "version 3.0 of 2024-05-01, page 12"), (None, None), ("", "")]
    rows = spark.createDataFrame(pairs, "text string, wanted string")
    for text, wanted in rows.select(personal_data.redact_column(F.col("text")), "wanted").collect():
        assert text == wanted


def test_field_on_unseen_sentences():
    field = personal_data.trained_field()
    sentences = list(personal_data._made_up_sentences(150, seed=77))
    assert sum(field.decode(text) == spans for text, spans in sentences) >= 0.95 * len(sentences)


@pytest.mark.parametrize("text, wanted", [
    # invented numbers and passwords; the accounts are the public examples of their format
    ("call 020 7946 0958 today", [("020 7946 0958", "phone")]), ("it is 123-45-6789, thanks", [("123-45-6789", "national_id")]),
    ("pay to GB29 NWBK 6016 1331 9268 19 now", [("GB29 NWBK 6016 1331 9268 19", "account")]),
    ("DE89370400440532013000", [("DE89370400440532013000", "account")]), ("password=hunterhunter ok", [("hunterhunter", "secret")]),
    # wrong check digits, and words about passwords
    ("pay to GB29 NWBK 6016 1331 9268 18 now", []), ("number 2123465659789240 here", []), ("the password is good", []), ("", []),
])
def test_kinds_that_only_the_field_finds(text, wanted):
    base, spans = personal_data.find_spans(personal_data.trained_field(), text)
    assert base == [] and [(text[a:b], kind) for a, b, kind in spans] == wanted


@pytest.mark.parametrize("text", ["x 212-555-0199 y", "pwd=abcdefgh 12", "a@b 1.2.3.4", "no entity"])
def test_decoding_equals_the_best_of_all_segmentations(text):
    field = personal_data.trained_field()
    count, spans, features = field.candidates(text)
    scores = features @ field.weights if spans else features

    def ways(at, before):
        if at == count:
            yield 0.0, []
            return
        for score, found in ways(at + 1, 0):
            yield field.follows[before, 0] + score, found
        for (first, after, start, end), own in zip(spans, scores):
            if first == at:
                for kind, name in enumerate(personal_data.KINDS, 1):
                    for score, found in ways(after, kind):
                        yield field.follows[before, kind] + own[kind - 1] + score, [(start, end, name), *found]

    assert field.decode(text) == max(ways(0, 0), key=lambda way: way[0])[1]


def test_language_on_unseen_texts(spark):
    words = {"en": "the and of with from this that house river", "de": "der und nicht mit von dieser haus fluss straße",
             "fr": "les une dans avec être où maison rivière très"}
    # made-up word salads
    rows = [(" ".join(w.split()[(i * k) % 9] for k in range(1, 30 + i % 7)), lang) for lang, w in words.items() for i in range(150)]
    model = language.fit(spark.createDataFrame(rows[::2] + [(None, "en"), ("x", None)], "text string, lang string"))
    found = model.predict([text for text, _ in rows[1::2]])
    assert sum(lang == own for (lang, _), (_, own) in zip(found, rows[1::2])) >= 0.95 * len(found)
    assert model.predict([None, "", "12 + 3", "the " * 50_000])[:3] == [("und", 0.0)] * 3
    assert all(0 <= score <= 1 for _, score in found)


def test_language_learns_from_every_text(spark):
    # made-up word salads; only the labelled texts outside the start hold the words of the second kind
    rows = [(" ".join(f"{w}{(i * k) % 7}" for k in range(1, 60)), lang)
            for lang, words in {"en": ["river", "qxqx"], "de": ["fluss", "jyjy"]}.items() for w in words for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    known, counts = language._known(docs, 1_500, most=1.0)
    known = known.withColumn("started", ~F.col("text").rlike("qxqx|jyjy"))
    start = language._begin(known, counts, 1_500)
    model, scores = language._teach(start, known, counts)
    assert scores.sum() == 800  # each text that gave no start is scored, and none twice
    unseen = [("qxqx1 qxqx5 " * 20, "en"), ("jyjy6 jyjy2 " * 20, "de")]

    def right(model):
        return [dict([found]).get(lang, 0) for found, (_, lang) in zip(model.predict([t for t, _ in unseen]), unseen)]

    assert min(right(model)) > max(0.5, min(right(start)))


def test_edit_response_equals_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_PER_RANGE", 3)
    found = {row.doc_id: row for row in fingerprints.edit_response(docs).collect()}
    hasher = StretchHasher()

    def signature(text):
        ends = []
        fingerprints.parse(text, ends, set())
        return fingerprints._signature(hasher, text, ends)

    texts = [text or "" for text in TEXTS][::-1]
    for i, text, following in zip(range(len(texts) - 1, -1, -1), texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own = signature(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == own.astype(">u4").tobytes().hex()
        assert found[i].near_edited == fingerprints.likeness(own, signature(edited))
        assert found[i].near_next == fingerprints.likeness(own, signature(following))
    assert fingerprints.edit_response(docs.limit(0)).count() == 0


def test_license_notices():
    text = "Ab cd.\nLicensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 2.\nlicense plates"
    found = [(text[a:b], name) for a, b, name, *_ in licenses.find_notices(text)]
    assert [name for _, name in found] == ["CC-BY-NC-4.0", "GPL-2.0"]
    assert found[0][0] == "Licensed under CC BY-NC 4.0"
    assert licenses.find_notices("my driving licence expired") == []


@pytest.mark.parametrize("before", [0, 100, 235, 250, 270, 280, 1000, 9000])
def test_license_notice_at_any_distance_from_another_word_of_licensing(before):
    text = "A license " + "river " * (before // 6) + "\nLicensed under the Apache License, Version 2.0.\n" + "stone " * 900
    assert [name for _, _, name, *_ in licenses.find_notices(text * 2)] == ["Apache-2.0"] * 2


def test_license_notice_beside_likelier_templates():
    text = "Older parts were under the GNU General Public License, version 1. Released under the MIT License."
    assert [(text[a:b], name) for a, b, name, *_ in licenses.find_notices(text)] == [("Released under the MIT License", "MIT")]


def test_long_license_notices_are_found_whole():
    for name, _, text in licenses.LONG_TEMPLATES:
        lines = "\n".join(f" * {line}" for line in textwrap.wrap(text, 70)).replace("this software", "this package", 1)
        (start, end, own, saved, _), = licenses.find_notices(f"Copyright someone\n{lines}\n\nint main() " + "stone " * 50)
        assert own == name and saved > 0 and end - start > 0.95 * len(lines) - 10


def test_hashes_tell_words_apart_that_collide_modulo_powers_of_two():
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    codes = np.frombuffer(f"{word} {other} {word}".encode(), "uint8")
    starts = np.array([0, 2049, 4098])
    first, second, third = StretchHasher()(codes, starts, starts + 2048)
    assert first == third != second


def test_language_needs_letters_and_labels(spark):
    model = language.train(["the river and the house " * 5, "der fluss und das haus " * 5], ["en", "de"], epochs=1)
    assert [lang == "und" for lang, _ in model.predict(["½", "Ⅷ", "²", "the"])] == [True, True, True, False]
    nothing = language.fit(spark.createDataFrame([("text", None)], "text string, lang string"))
    assert nothing.predict(["text"]) == [("und", 0.0)]
