"""Exact deduplication with content-defined chunking, using native DataFrame operations.

Each text is split into chunks at content-defined boundaries. Chunks are deduplicated across the
corpus by byte comparison and assigned identifiers that are verified to be collision-free. Two texts
are then equal if and only if their recipes (ordered lists of chunk identifiers) are equal, so no
result relies on a hash alone. Each task shuffles its distinct chunks only once, full texts are
never shuffled, and all grouping and joining runs on recipes about 1% of the size of the texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    regexp_extract_all,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from betaline.llm.skew import salted_left_join
from betaline.llm.text import lower_ascii, null_to_empty, sha256
from betaline.operators.columns import with_columns_once
from betaline.session import materialize

# A clause ends at a sentence terminator or newline, or after 256 characters if there is none.
_CLAUSE_PATTERN = r"[^.!?\n]{0,255}(?s:.)"


def exact_duplicate_groups(
    docs: DataFrame,
    clauses_per_chunk: int = 16,
    identifier_bytes: Sequence[int] = (8, 16, 32),
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns, for each row, `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept` and
    the `text_sha256` of the lowercased text. Null and empty texts form one group. Duplicate rows
    are each counted and returned. Rows with a null id are never marked `kept`.

    Chunk identifiers use the first width in `identifier_bytes` that produces no collisions.
    """
    chunked_df = chunk_texts(docs, clauses_per_chunk)
    width = find_collision_free_width(chunked_df, identifier_bytes)
    chunk_ids = transform("chunks", lambda chunk: substring(_digest(chunk), 1, width))
    recipes = materialize(
        chunked_df.select(
            "doc_id", chunk_ids.alias("recipe"), sha256("text").alias("text_sha256")
        )
    )
    duplicate_groups = (
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    keep_id = coalesce("keep_id", "doc_id")
    return salted_left_join(
        recipes, duplicate_groups, "recipe", spread_by="doc_id"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(col("doc_id") == keep_id, lit(False)).alias("kept"),
        "text_sha256",
    )


def chunk_texts(docs: DataFrame, clauses_per_chunk: int) -> DataFrame:
    """Return `doc_id`, the lowercased `text` and its content-defined `chunks`.

    A chunk ends after a clause whose hash is divisible by `clauses_per_chunk`. An edit therefore
    changes only the chunks it touches, and near-duplicates share the rest.
    """
    lowercased = {"text": lower_ascii(null_to_empty("text"))}
    clauses = {"clauses": regexp_extract_all("text", lit(_CLAUSE_PATTERN), 0)}

    def mark_boundary(clause: Column, index: Column) -> Column:
        is_last = index + 1 == size("clauses")
        return when(is_last | (xxhash64(clause) % clauses_per_chunk == 0), index + 1)

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), lit(0))
        return concat_ws("", F.slice("clauses", start + 1, end - start))

    df = docs.select("doc_id", "text")
    for step in (
        lowercased,
        clauses,
        {"ends": array_compact(transform("clauses", mark_boundary))},
    ):
        df = with_columns_once(df, step)
    return df.select("doc_id", "text", transform("ends", build_chunk).alias("chunks"))


def find_collision_free_width(chunked_df: DataFrame, widths: Sequence[int]) -> int:
    """Return the first digest prefix width at which no two distinct chunks collide."""
    distinct_chunks = chunked_df.select(explode("chunks").alias("chunk")).distinct()
    digests = materialize(distinct_chunks.select(_digest(col("chunk")).alias("digest")))
    for width in widths:
        prefix_counts = digests.groupBy(substring("digest", 1, width)).count()
        if prefix_counts.filter(col("count") > 1).isEmpty():
            return width
    raise ValueError(
        f"Different chunks share an identifier at each of the widths {widths}."
    )


def _digest(chunk: Column) -> Column:
    return unhex(sha256(chunk))
