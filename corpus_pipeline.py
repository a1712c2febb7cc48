"""Prepare a text corpus for training: identify languages, drop near duplicates, redact personal
data, mix the sources to target weights, and encode the result as tokens.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept, and
returns what it keeps.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, language_id, near_duplicates, personal_data, source_mix
from ledgerloom.llm.common import read_table
from ledgerloom.session import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language (no text, or no letter in it) and label the others' language."""
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify(docs, profiles).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    first = near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = personal_data.redact(docs, personal_data.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop whole documents so that the sources come near their target weights.

    A document stays as many times as the mix takes its words; a part counts as one more time with
    that part's probability, drawn from a hash of its id.
    """
    sized = source_mix.with_sizes(docs, "doc_id")
    taken = (source_mix.mix(sized.withColumnRenamed("doc_id", "row"), source_mix.source_shares(sized))
             .groupBy(F.col("row").alias("doc_id")).agg(F.sum("n_words").alias("taken")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    times = (taken.join(sized, "doc_id").select("doc_id", F.floor(F.col("taken") / F.col("size") + draw).cast("int").alias("times"))
             .where("times > 0"))
    return docs.join(times, "doc_id").withColumn("_", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, and the bytes that they decode to.

    There is one row for each time a document is in the mix.
    """
    ranks = byte_bpe.read_ranks()
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
