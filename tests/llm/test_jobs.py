"""Each job of the text operators over small tables: columns, types, and values worked out another way."""

import hashlib
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from gapstar.llm import byte_bpe, jobs, mixing, personal_data

#: Made-up documents: copies, a null, an empty text, personal data that belongs to nobody, a licence line.
DOCUMENTS = [
    (1, "the river runs past the old mill and the boats wait for the rain " * 3, "en", "web"),
    (2, "the river runs past the old mill and the boats wait for the rain " * 3, "en", "books"),
    (3, None, None, None), (4, "", "en", "web"), (5, "Write to anna@example.org or call +39 06 5550 1234 now", "en", "web"),
    (6, "Licensed under CC BY 3.0.\nder fluss und das haus " * 2, "de", "web"), (7, "河流经过老磨坊" * 40, "zh", "web"),
]

COLUMNS = {
    jobs.embedding_near_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.token_ids: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
                              "spans string, n_spans bigint",
    jobs.source_mix: "doc_id bigint, source string, lang string, n_tokens bigint, probability double, sampled boolean",
    jobs.document_near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.fingerprint_response: "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                               "edited_fingerprint string, near_edited double, near_next double",
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    jobs.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    jobs.license_notices: "doc_id bigint, n_notices bigint, licenses string",
    jobs.token_alignment: "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                          "count_sum bigint, groups_sha256 string",
    jobs.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                           "n_repeat_words bigint, base_failed boolean, kept boolean",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string").write.parquet(f"{base}/documents.parquet")
    vectors = [(1, [1.0, 0.0] * 32), (2, [1.0, 0.001] * 32), (3, [0.0, 1.0] * 32), (4, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{base}/embeddings.parquet")
    return base


@pytest.fixture(scope="module")
def results(spark, tables):
    return {job: job(spark, tables) for job in COLUMNS}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_rows(results, job):
    types = dict(results[job].dtypes)
    assert {name: types.get(name) for name, _ in map(str.split, COLUMNS[job].split(", "))} == dict(
        map(str.split, COLUMNS[job].split(", ")))
    key = results[job].columns[0]
    assert sorted(r[0] for r in results[job].select(key).collect()) == list(range(1, 5 if key == "vec_id" else 8))


def _digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_values(results):
    rows = {job.__name__: {r[0]: r for r in result.collect()} for job, result in results.items()}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=byte_bpe.read_ranks(
        byte_bpe.read_vocabulary(jobs.BYTE_BPE_RANKS)))
    for doc, text, *_ in DOCUMENTS:
        ids, base = encoding.encode_ordinary(text or ""), personal_data.base_spans(text or "")
        assert tuple(rows["token_ids"][doc])[1:4] == (len(ids), _digest(",".join(map(str, ids))), _digest(text or ""))
        assert rows["source_mix"][doc].n_tokens == len(ids)
        assert rows["personal_data_spans"][doc].base_sha256 == _digest(",".join(f"{kind}:{a}:{b}" for a, b, kind in base))
        assert rows["personal_data_spans"][doc].n_spans == (2 if doc == 5 else 0)
        shard = rows["document_shards"][doc]
        assert (shard["size"], shard.text_crc32) == (len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
        assert rows["document_token_counts"][doc].n_bytes == len((text or "").encode())
    assert [rows["document_near_duplicates"][doc].component_id for doc in range(1, 8)] == [1, 1, 3, 4, 5, 6, 7]
    assert [rows["embedding_near_duplicates"][vec].n_links for vec in range(1, 5)][3] == 0
    assert rows["license_notices"][6].licenses == "CC-BY-3.0" and rows["license_notices"][6].n_notices == 2
    assert rows["document_languages"][3].lang_pred == "und"
    assert rows["quality_verdicts"][5].base_failed and not rows["quality_verdicts"][5].kept


def test_texts_without_blanks_have_as_many_tokens_as_others(spark):
    texts = spark.createDataFrame([("河流经过老磨坊" * 100,), ("",), (None,)], "text string")
    measured = texts.select(mixing.tokens_and_topic(spark, F.col("text"), byte_bpe.read_vocabulary(jobs.BYTE_BPE_RANKS)).alias("m"))
    counts = [r.m.n_tokens for r in measured.collect()]
    assert counts[0] >= 300 and counts[1:] == [0, 0]
