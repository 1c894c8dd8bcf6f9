"""Predefined queries that run the corpus operators on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    transform,
)

from starloom.llm import mixing, simhash, spot_signatures, toxicity
from starloom.llm.bpe import BytePairCodec
from starloom.llm.corpus import in_fold, read_table
from starloom.llm.embedding_dedup import find_near_duplicate_vectors
from starloom.llm.language import LanguageModel
from starloom.llm.personal_data import PII_TYPES, find_personal_data
from starloom.llm.site_style import extract_main_text
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.token_ids import count_ids, tokenizer_path
from starloom.sources.scratch import Scratch

MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights(5, 2, 1), volume=1.0, max_epochs=3
)


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files with end token 0, then read them back with checksums."""
    output_path = Scratch(spark).path("tokens")
    docs = read_table(spark, source_dir, "documents")
    write_token_files(docs, output_path, tokenizer_path(), end_id=0)
    stored = read_token_files(spark, output_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, source_dir, "labels"))
    scored = docs.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words used from each document under :data:`MIX_CONFIG`."""
    return mixing.CorpusMix(
        read_table(spark, source_dir, "documents"), MIX_CONFIG
    ).usage()


def spot_signature_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a group of documents with matching spot signatures."""
    return spot_signatures.find_matching_groups(
        read_table(spark, source_dir, "documents")
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's strict PII match counts and digest, plus all spans as a string."""
    doc_spans = find_personal_data(read_table(spark, source_dir, "documents"))
    return doc_spans.withColumn(
        "strict", expr("filter(spans, span -> NOT span.learned)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(strict, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_TYPES
        ),
        sha2(_format_spans("strict"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash as a hex string and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, source_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    return encode_with_digests(read_table(spark, source_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = LanguageModel.fit(docs.where(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score", "guess.rejected"
    )


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return find_near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit the toxicity model on all labels except the held-out third."""
    return toxicity.ToxicityModel.fit(docs, labels.where(~_is_toxicity_holdout()))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's packed token ``ids``, token count, and digests of ids and decoded text."""
    codec = BytePairCodec(docs.sparkSession, tokenizer_path())
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        count_ids("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(1, 3)


def _format_spans(spans_col: str) -> Column:
    parts = transform(
        spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
