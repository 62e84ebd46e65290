"""Queries that run the corpus operators on full tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    when,
)

from betaline.llm.exact_dedup import exact_duplicate_groups
from betaline.llm.inputs import read_corpus
from betaline.llm.licenses import scan_licenses
from betaline.llm.mixing import mix_sources
from betaline.llm.neighbours import nearest_neighbours
from betaline.llm.piece_model import PieceModel
from betaline.llm.pieces import round_trip
from betaline.llm.secrets import DETECTORS, document_key, find_secrets
from betaline.llm.simhash import find_near_duplicate_groups
from betaline.llm.text import sha256
from betaline.llm.toxicity import ToxicityModel, score_toxicity
from betaline.llm.toxicity_training import train_toxicity
from betaline.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df

PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUERY_EVERY = 50

# URL filter rules for pages, as (action, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license phrase positions and detected license labels for each document."""

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        join_labels(col("mentions.label")).alias("base_labels"),
        join_labels(concat("mentions.label", "spans.label")).alias("labels"),
        "score",
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(read_corpus(spark, sf_dir, "documents")).drop(
        "token_bytes"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = read_corpus(spark, sf_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and digest of each document's strong findings, and all reported spans.

    The span of a strong finding covers the full match, so an assignment starts at its keyword.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    span = concat_ws(":", "kind", "start", "end").alias("span")

    def collect_spans(condition: Column) -> Column:
        entries = collect_list(when(condition, struct("start", "detector", span)))
        return array_join(sort_array(entries)["span"], ",")

    count_aggs = {
        f"n_{d.kind}": count_if(col("kind") == d.kind) for d in DETECTORS if d.strong
    }
    span_aggs = {
        "base": collect_spans(col("strong")),
        "spans": collect_spans(lit(True)),
    }
    start = when(col("strong"), col("match_start")).otherwise(col("start"))
    findings = find_secrets(docs).withColumn("start", start)
    findings = findings.groupBy(struct("doc_id", "version").alias("document"))
    findings = findings.agg(
        *(column.alias(name) for name, column in (count_aggs | span_aggs).items())
    )
    return (
        docs.select("doc_id", document_key().alias("document"))
        .join(findings, "document", "left")
        .fillna(dict.fromkeys(count_aggs, 0) | dict.fromkeys(span_aggs, ""))
        .select("doc_id", *count_aggs, sha256("base").alias("base_sha256"), "spans")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document in the group is kept."""
    return exact_duplicate_groups(read_corpus(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether the URL rules allow or block each page, directly or through an alias."""
    return apply_url_rules(
        read_corpus(spark, sf_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, searching all other embeddings."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a mixture the same size as the corpus, with near-uniform source weights."""
    return mix_sources(read_corpus(spark, sf_dir, "documents"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus(spark, sf_dir, "documents"), labels)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `token_bytes`, token count, and digests of its token ids and decoded text.

    The model is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    model = PieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return docs.select("doc_id", round_trip("text", model).alias("trip")).select(
        "doc_id",
        (length("trip.token_bytes") / 4).cast("bigint").alias("n_tokens"),
        sha256("trip.token_bytes").alias("ids_sha256"),
        sha256("trip.decoded").alias("decoded_sha256"),
        "trip.token_bytes",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
