"""Each operator applied to its whole table, as functions of (SparkSession, tables folder).

``base`` holds the tables as ``<name>.parquet``: ``documents`` (doc_id, text, lang, source) and
``embeddings`` (vec_id, embedding).  Vocabularies come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapstar.llm import alignment, byte_bpe, fingerprints, language, licenses, mixing, personal_data, quality, token_counts
from gapstar.llm import embeddings as em
from gapstar.llm import near_duplicates as nd
from gapstar.llm import shards as sh
from gapstar.llm.storage import stored
from gapstar.sources.tables import read_table

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 2048


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Vectors with the number of others at cosine 0.9 or more, and the group each belongs to."""
    return em.near_duplicate_vectors(read_table(spark, base, "embeddings"))


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_vocabulary(BYTE_BPE_RANKS)
    docs = read_table(spark, base, "documents")
    coded = docs.select("doc_id", byte_bpe.round_trip_column(spark, F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("coded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of each document: counts per kind, and all spans as ``kind:start:end``."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", personal_data.spans_column(F.col("text")).alias("found"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.BASE_KINDS),
                        F.sha2(joined("found.base").cast("binary"), 256).alias("base_sha256"),
                        joined("found.spans").alias("spans"), F.size("found.spans").cast("long").alias("n_spans"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Each document's sampling probability for a balanced half of all tokens, and whether it is drawn."""
    docs = read_table(spark, base, "documents")
    measure = mixing.tokens_and_topic(spark, F.col("text"), byte_bpe.read_vocabulary(BYTE_BPE_RANKS))
    measured = docs.select("doc_id", "source", "lang", measure.alias("measured"))
    measured = stored(measured.select("doc_id", "source", "lang", "measured.*"), "source_mix")
    targets = mixing.tempered_targets(measured, "n_tokens", ["source", "lang", "topic"])
    mixed = mixing.with_probability(measured, measured, "n_tokens", targets)
    return mixed.withColumn("sampled", mixing.drawn(F.col("probability"), F.col("doc_id")))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return nd.near_duplicates(read_table(spark, base, "documents"), width=2, percent=80)


def fingerprint_response(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of documents and of edited forms of them, and how alike they are."""
    return fingerprints.edit_response(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.language_column(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts, whether they exceed the limit, and how many characters fit it."""
    vocabulary = byte_bpe.read_vocabulary(WORD_BPE).decode()
    counts = token_counts.count_column(spark, F.col("text"), vocabulary, TOKEN_LIMIT)
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        counts.alias("found"))
    return found.select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                        "found.fitting_chars")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Forty shards of near equal bytes, equal texts together."""
    placed = sh.shard(read_table(spark, base, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of each document, with their wording differences."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", licenses.notices_column(F.col("text")).alias("notices"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"), "notices")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """What line rules leave of each document, its base measures, and whether it is good enough to keep."""
    return quality.judge_documents(read_table(spark, base, "documents")).drop("cleaned")


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and how usual the links between them are."""
    vocabularies = map(byte_bpe.read_vocabulary, (BYTE_BPE, PIECE_BPE))
    aligned = alignment.align_tokens(read_table(spark, base, "documents"), *vocabularies, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
