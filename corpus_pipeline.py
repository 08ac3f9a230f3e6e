"""A training corpus from raw documents: language, duplicates, personal data, mixture, tokens.

Each stage is a function of (spark, docs, tables folder).  ``run`` writes every stage's result as
Parquet to the shared checkpoint folder and reads it again as the next stage's documents, so a lost
executor costs no more than its tasks of the running stage.  Documents may have more columns than
``doc_id``, ``text``, ``lang`` and ``source``; all but the last stage keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapstar.llm import byte_bpe, language, mixing, near_duplicates, personal_data
from gapstar.llm.jobs import BYTE_BPE_RANKS
from gapstar.llm.storage import stored
from gapstar.sources.tables import read_table

#: Name of the column that a stage adds for its own use and drops again.
OWN = "__corpus_stage"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name missing languages and drop documents in no language, such as null texts and noise.

    What counts as noise follows from the scores of labelled texts.  Without any labelled text there
    is nothing to learn from, and all texts with a letter stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model, least = language.fit_with_least_score(docs)
    found = docs.withColumn(OWN, language.language_column(model, F.col("text")))
    found = found.where((F.col(f"{OWN}.lang") != language.UNDETERMINED) & (F.col(f"{OWN}.score") >= least))
    return found.withColumn("lang", F.coalesce("lang", f"{OWN}.lang")).drop(OWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of five-word shingles.

    Rows that repeat an id are one document and stay together; rows without an id stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where("not kept").select(F.col("doc_id").alias(OWN)).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped[OWN], "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; other text stays as it is."""
    return docs.withColumn("text", personal_data.redact_column(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of all tokens so that small sources, languages and topics weigh more."""
    columns = [F.col(c) for c in docs.columns]
    measure = mixing.tokens_and_topic(spark, F.col("text"), byte_bpe.read_vocabulary(BYTE_BPE_RANKS))
    measured = docs.select(F.struct(*columns).alias("doc"), "source", "lang", F.xxhash64("doc_id", "text").alias("row"),
                           measure.alias("measured"))
    measured = measured.select("doc", "source", "lang", "row", "measured.*")
    sums = stored(measured.groupBy("source", "lang", "topic").agg(F.sum("n_tokens").alias("n_tokens")), "source_mix")
    targets = mixing.tempered_targets(sums, "n_tokens", ["source", "lang", "topic"])
    mixed = mixing.with_probability(measured, sums, "n_tokens", targets)
    return mixed.where(mixing.drawn(F.col("probability"), F.col("row"))).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    ranks = byte_bpe.read_vocabulary(BYTE_BPE_RANKS)
    coded = docs.select("doc_id", "text", byte_bpe.round_trip_column(spark, F.col("text"), ranks).alias("coded"))
    whole = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_tokens"), whole.alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
