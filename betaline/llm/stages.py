"""Pipeline stages from raw corpus to training tokens. All but the last return documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.types import StructType

from betaline.llm.exact_dedup import exact_duplicate_groups
from betaline.llm.inputs import SCHEMAS
from betaline.llm.mixing import mix_sources
from betaline.llm.queries import tokenize_documents, toxicity_model
from betaline.llm.simhash import find_near_duplicate_groups
from betaline.llm.toxicity import filter_toxic_documents
from betaline.operators.ranking import first_per_key
from betaline.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels in `sf_dir`. Empty texts are kept."""
    return filter_toxic_documents(
        _select_document_columns(docs), toxicity_model(spark, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including null and empty ones, keeping the highest `doc_id`.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is used.
    """
    docs = _deduplicate_by_id(_select_document_columns(docs))
    return _exclude_documents(docs, exact_duplicate_groups(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each near-duplicate group.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is used.
    """
    docs = _deduplicate_by_id(_select_document_columns(docs))
    groups = find_near_duplicate_groups(docs)
    return _exclude_documents(docs, groups.filter(col("doc_id") != col("component_id")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row once per time the mixture samples its document. Drop texts with no words."""
    docs = _select_document_columns(docs)
    key = struct("doc_id", "source").alias("key")
    return docs.select(key, "*").join(mix_sources(docs).select(key), "key").drop("key")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text and decode it back. Null text is encoded as an empty string."""
    return tokenize_documents(docs)


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*StructType.fromDDL(SCHEMAS["documents"]).names)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ID. Check IDs first to avoid shuffling texts if all are unique."""
    docs = docs.dropna(subset="doc_id")
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    return first_per_key(docs, ["doc_id"], [desc(name) for name in docs.columns])


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove documents whose `doc_id` appears in `excluded`.

    The IDs are materialized so that Spark knows their size and broadcasts them if small enough.
    """
    return docs.join(materialize(excluded.select("doc_id")), "doc_id", "left_anti")
