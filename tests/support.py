"""Test helpers for building small tables and comparing results."""

import datetime
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from betaline.definitions import sql_definition
from betaline.sources.folder import Folder
from betaline.sources.inputs import SCHEMAS
from betaline.sources.warehouse import Table

FIRST_DAY = datetime.date(2024, 1, 1)

# Make small tables behave like large ones: split them across many tasks and Arrow batches,
# and disable size-based broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def day(offset: int) -> datetime.date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return FIRST_DAY + datetime.timedelta(int(offset))


def moment(time_str: str, day_offset: int = 0) -> datetime.datetime:
    """Return the timestamp for an ISO time such as "14:30:05" on `day(day_offset)`."""
    return datetime.datetime.combine(
        day(day_offset), datetime.time.fromisoformat(time_str)
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a DataFrame from the same arguments as `make_arrow_table`."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def series(column: str, **funds: Iterable[float | None]) -> DataFrame:
    """Build a DataFrame with a daily time series for each fund, starting at `FIRST_DAY`."""
    rows = [
        (symbol, day(i), v)
        for symbol, values in funds.items()
        for i, v in enumerate(values)
    ]
    return make_df(f"symbol string, date date, {column} double", rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_reference_sql(
    name: str, data_dir: str | Path, **overrides: pa.Table
) -> pa.Table:
    """Run a SQL definition in DuckDB on the tables in `data_dir`, replacing any in `overrides`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if table in overrides:
                conn.register(table, overrides[table])
            else:
                conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), name
        )
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-7,
            1e-10,
            err_msg=name,
        )


@contextmanager
def stopped_at(table: Table, committed: bool = False) -> Iterator[None]:
    """Expect a write to `table` and inject a failure just before commit (after, if `committed`)."""
    original_write_note = Folder.write_note

    def write_or_fail(folder: Folder, name: str, text: str = "") -> None:
        is_target = folder.path.endswith(f"/{table.layer}/{table.name}")
        if committed or not is_target:
            original_write_note(folder, name, text)
        if is_target:
            raise InterruptedError("stopped by the test")

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped by the test"
    )
    with patch.object(Folder, "write_note", write_or_fail), expect_failure:
        yield


@contextmanager
def configured(overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the active Spark session's configuration."""
    conf = SparkSession.active().conf
    original_values = {key: conf.get(key) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
