"""Operators that compare or place all rows of a table, against brute force on small tables."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gapstar.llm import mixing, shards
from gapstar.llm.embeddings import near_duplicate_vectors
from gapstar.llm.groups import rows_of
from gapstar.llm.near_duplicates import near_duplicates


def lowest(ids, links):
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, block_rows", [(2, 512), (2, 3), (5, 512)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, width, block_rows):
    monkeypatch.setattr("gapstar.llm.groups.BLOCK_ROWS", block_rows)
    random = np.random.default_rng(width)
    texts = [None, "", " \n", "one", "One", "two words", "É x", "é x"]
    for _ in range(6):  # families of edited copies, short and long
        base = [f"w{n}" for n in random.integers(0, 400, random.integers(8, 300))]
        for _ in range(8):
            words = list(base)
            for at in random.integers(0, len(words), random.integers(0, 1 + len(words) // 12)):
                words[at] = f"v{random.integers(99)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, node long")
    sets = [shingles(text, width) for text in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = lowest(range(len(sets)), links)
    for row in near_duplicates(docs, width).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (
            len(sets[row.doc_id]), low[row.doc_id], row.doc_id == low[row.doc_id])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_are_not_compared_are_not_shuffled(spark):
    texts = spark.range(20_000).select(F.col("id").alias("node"), F.lit("a text").alias("text"))
    nodes = spark.range(0, 20_000, 7).select(F.col("id").alias("node"))
    found = rows_of(texts, nodes)
    ids = [row.node for row in found.collect()]
    assert set(range(0, 20_000, 7)) <= set(ids) and len(ids) == len(set(ids)) < 2_900
    assert found.columns == ["node", "text"] and "SortMergeJoin" not in found._jdf.queryExecution().toString()
    assert rows_of(texts, nodes.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["two words", "now three words"])
def test_single_text_shorter_than_a_shingle(spark, text):
    row, = near_duplicates(spark.createDataFrame([(7, text)], "doc_id long, text string"), 5).collect()
    assert (row.n_shingles, row.component_id, row.kept) == (1, 7, True)


def test_near_duplicate_vectors_equal_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(60, 32))
    vectors = np.concatenate([vectors, vectors[:20] + random.normal(0, 0.1, (20, 32)), vectors[:5]])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    low = lowest(range(len(units)), list(zip(*(x.tolist() for x in np.nonzero(linked)))))
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    for row in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect():
        own = row.vec_id < len(units)
        assert row.n_links == (linked[row.vec_id].sum() if own else 0)
        assert row.component_id == (low[row.vec_id] if own else row.vec_id)


def test_even_cuts_are_as_good_as_any():
    random = np.random.default_rng(1)
    for _ in range(200):
        sizes, count = random.integers(0, 9, 7).tolist(), int(random.integers(1, 4))
        cuts = shards.even_cuts(sizes, count)
        assert len(cuts) == count - 1

        def largest(cuts):
            return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))

        assert largest(cuts) == min(largest(c) for c in combinations(sorted([*range(8)] * 2), count - 1))


def test_shards_keep_equal_texts_together(spark):
    texts = [None, "", "ä", *(f"text {i % 150} " * (i % 150) for i in range(600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = shards.shard(docs, 5).toPandas()
    assert placed.sort_values("doc_id")["size"].tolist() == [len((t or "").encode()) + 16 for t in texts]
    assert placed.groupby("text_crc32")["shard"].nunique().max() <= 2  # null and empty texts may part
    assert placed.groupby("shard")["size"].sum().max() < 1.1 * placed["size"].sum() / 5
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert shards.shard(docs.limit(0)).count() == 0


def test_raked_mixture_meets_targets(spark):
    rows = [(i, "ab"[i % 5 == 0], ["x", "y", None][i % 3], 1 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    targets = {"source": {"a": 0.6, "b": 0.4}, "lang": {"x": 0.5, "y": 0.3}}
    chances = mixing.with_probability(docs, docs, "n_tokens", targets, budget=0.3).withColumnRenamed("probability", "chance")
    mixed = chances.toPandas()
    expected = mixed["n_tokens"] * mixed["chance"]
    assert expected.sum() == pytest.approx(0.3 * mixed["n_tokens"].sum())
    assert (expected.groupby(mixed["source"]).sum() / expected.sum()).tolist() == pytest.approx([0.6, 0.4])
    assert (expected.groupby(mixed["lang"].fillna("z")).sum() / expected.sum()).tolist() == pytest.approx([0.5, 0.3, 0.2])
    sampled = chances.where(mixing.drawn(F.col("chance"), F.col("doc_id"))).count()
    assert abs(sampled - mixed["chance"].sum()) < 120


@pytest.mark.parametrize("tokens, share, wanted", [
    ([99, 1], [0.9, 0.1], [49, 1]), ([5, 95], [0.62, 0.38], [5, 45]), ([0, 10], [0.5, 0.5], [0, 5]), ([], [1], [])])
def test_others_make_up_for_a_category_sampled_whole(tokens, share, wanted):
    tokens = np.array(tokens, float)
    chances = mixing.rake(tokens, [np.arange(len(tokens))], [np.array(share)], 0.5)
    assert (tokens * chances).tolist() == pytest.approx(wanted)


def test_budget_is_met_across_columns():
    random = np.random.default_rng(3)
    for _ in range(50):
        tokens = random.pareto(0.7, 60) * 100
        places = [random.integers(0, n, 60) for n in (9, 4, 3)]
        shares = [np.sqrt(np.bincount(place, tokens)) for place in places]
        chances = mixing.rake(tokens, places, [share / share.sum() for share in shares], 0.5)
        assert (tokens * chances).sum() == pytest.approx(tokens.sum() / 2)
        assert 0 <= chances.min() and chances.max() <= 1


def test_equal_sources_are_sampled_equally(spark):
    rows = [(f"s{i // 2}" if i > 1 else None, "ab"[i % 2], 10) for i in range(600)]
    docs = spark.createDataFrame(rows, "source string, lang string, n_tokens long")
    targets = mixing.tempered_targets(docs, "n_tokens", ["source", "lang"])
    mixed = mixing.with_probability(docs, docs, "n_tokens", targets).toPandas()
    assert len(mixed) == 600 and mixed["probability"].tolist() == pytest.approx([0.5] * 600)


def test_language_stage_names_languages_and_drops_noise(spark):
    # made-up word salads, and noise with few letters
    words = {"en": "the and of with from this that house river", "de": "der und nicht mit von dieser haus fluss straße"}
    rows = [(" ".join(w.split()[(i * k) % 9] for k in range(1, 30 + i % 7)), lang if i % 4 else None, lang)
            for lang, w in words.items() for i in range(600)]
    noise = [(f"{i * 7919} ; 4{i} -- x 00{i}.{i} | 17 / {i * 31} #", None, "noise") for i in range(40)]
    docs = spark.createDataFrame(rows + noise, "text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").toPandas()
    assert (kept["source"] != "noise").all() and len(kept) >= 0.99 * len(rows)
    assert (kept["lang"] == kept["source"]).mean() > 0.98


def test_pipeline_stages_on_odd_documents(spark):
    # made-up documents with a null in every column
    long = " ".join(f"word{i % 97} river{i % 89}" for i in range(400))
    rows = [(1, long, "en", "s", 5), (2, long + " end", "en", "s", None), (3, None, None, None, None), (4, "12 34", "en", "s", 1),
            (5, "mail me at bob.77@mail.example.com please now", None, "t", 9), (None, "no id but letters", "de", None, 2)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for own in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        empty, docs = own.isEmpty(), own
        for name, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, "")
            assert docs.columns == own.columns
        kept = {row.doc_id: row.text for row in docs.collect()}
        assert set(kept) == (set() if empty else {1, 5, None})
        assert empty or kept[5] == "mail me at <EMAIL> please now"
        mixed = corpus_pipeline.STAGES[3][1](spark, docs, "")
        assert mixed.columns == own.columns
        assert all(row.decodes for row in corpus_pipeline.STAGES[4][1](spark, docs, "").collect())
