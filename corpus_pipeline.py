"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve their input columns. See the operator each stage calls for
how it handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starloom.llm import mixing, personal_data, queries, simhash, toxicity
from starloom.llm.corpus import read_table
from starloom.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop the documents it flags."""
    model = queries.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=3)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` from the redacted text."""
    text_length = coalesce(length("text").cast("long"), "n_chars")
    return personal_data.redact(docs).withColumn("n_chars", text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source meets its target share of words."""
    return mixing.CorpusMix(docs, queries.MIX_CONFIG).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, with digests of the IDs and of the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
