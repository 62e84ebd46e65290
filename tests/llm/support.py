"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from betaline.llm.inputs import SCHEMAS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "İstanbul ΣΟΦΟΣ Straße ÉCOLE \N{KELVIN SIGN}",
    "nul\x00byte and\x1fothers\x7f\x85\xa0\u2028.",
    "😀 漢字かな 𝔘𝔫𝔦 \ufffd",
    "...!!!\r\n\r\n???",
]


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ko li mu ne ra si to vé zu".split()
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        return word + "." * (rng.random() < 0.1)

    return " ".join(generate_word() for _ in range(num_words))


def documents(texts: Iterable[str | None], *extra_columns: str) -> DataFrame:
    """Build documents with IDs from 0, plus dummy `extra_columns` for testing name collisions."""
    return with_extra_columns(
        make_df("doc_id bigint, text string", enumerate(texts)), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns that the operator under test must ignore."""
    return df.select("*", *(lit("junk").alias(name) for name in names))


def make_duplicate_and_null_id_docs(text: str) -> DataFrame:
    """Build three documents with the same text: two with the same ID and one with a null ID."""
    return make_df("doc_id bigint, text string", [(1, text), (1, text), (None, text)])


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
