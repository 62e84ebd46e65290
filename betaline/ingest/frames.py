"""Parsing of raw price service responses: wide JSON frames, one per download attempt.

A frame is `{"columns": [[field, ticker], ...], "index": [date, ...], "data": [[cell, ...], ...]}`,
where the ticker in each header is optional.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    col,
    concat,
    count,
    exists,
    forall,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    lit,
    octet_length,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from betaline.functions.parsing import parse_date
from betaline.ingest.feed import parse_values
from betaline.marts.bars import BAR_VALUE_COLUMNS
from betaline.operators.columns import with_columns_once
from betaline.operators.ranking import first_per_key

MAX_ATTEMPTS = 3

_VALUES_SCHEMA = (
    "values array<struct<columns: array<array<variant>>, index: array<string>, "
    "data: array<array<string>>, seal: bigint>>, bad string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "bad",
}


def frame_bars(downloads: DataFrame) -> DataFrame:
    """Parse one bar per download and valid date, keeping the first entry for duplicate dates.

    If any header contains the requested symbol, only that symbol's columns are considered.
    Otherwise, all columns are.
    """
    frames = _decode_payloads(downloads.filter(col("symbol").isNotNull())).filter(
        "is_frame"
    )
    has_symbol = exists(
        "columns", lambda header: get(header, 1).eqNullSafe(col("symbol"))
    )
    with_indices = frames.withColumn("is_named", has_symbol).withColumns(
        {name: _find_column_index(name.capitalize()) for name in BAR_VALUE_COLUMNS}
    )
    explode_expr = posexplode(arrays_zip("index", "data")).alias("position", "entry")
    entries = with_indices.select(
        "download_id", "symbol", *BAR_VALUE_COLUMNS, explode_expr
    )
    with_dates = with_columns_once(entries, {"date": parse_date(col("entry.index"))})
    deduplicated = first_per_key(
        with_dates.dropna(subset="date"), ["download_id", "date"], ["position"]
    )
    raw_bars = deduplicated.withColumns(
        {name: get("entry.data", col(name)) for name in BAR_VALUE_COLUMNS}
    )
    return parse_values(raw_bars).select(
        "download_id", "symbol", "date", *BAR_VALUE_COLUMNS
    )


def find_malformed_downloads(downloads: DataFrame) -> DataFrame:
    """Return downloads without a valid frame, along with the `problem` and payload size."""
    is_single_value = (
        get_json_object(_payload_with_checksum(), "$.values[1].seal")
        == _payload_checksum()
    )
    problem = (
        when(col("payload").isNull(), "no_payload")
        .when(is_single_value & json_object_keys("payload").isNotNull(), "wrong_shape")
        .otherwise("not_a_json_object")
    )
    return (
        _decode_payloads(downloads)
        .filter(~col("is_frame"))
        .select(
            "download_id",
            "symbol",
            "run_date",
            "attempt",
            problem.alias("problem"),
            octet_length("payload").alias("payload_bytes"),
        )
    )


def audit_downloads(
    downloads: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Summarize download attempts per symbol and run date.

    Reports the first attempt within `max_attempts` that returned bars, if any.
    """
    frames = _decode_payloads(downloads.filter(col("symbol").isNotNull()))
    dates = array_distinct(array_compact(transform("index", parse_date)))
    is_successful = (col("attempt") <= max_attempts) & (col("bars") > 0)
    run_summary = (
        frames.withColumn("bars", when(col("is_frame"), size(dates)))
        .groupBy("symbol", "run_date")
        .agg(
            count("*").alias("attempts"),
            count("error").alias("errors"),
            F.min(when(is_successful, struct("attempt", "download_id", "bars"))).alias(
                "used"
            ),
        )
    )
    return run_summary.withColumns(
        {
            "used_download_id": col("used.download_id"),
            "bars": zeroifnull("used.bars").cast("bigint"),
            "status": when(col("used").isNull(), "skipped").otherwise("loaded"),
        }
    ).drop("used")


def _decode_payloads(downloads: DataFrame) -> DataFrame:
    """Decode each payload into `columns`, `index` and `data`, with an `is_frame` validity flag.

    Decoding payloads costs far more than shuffling them, and one row group can hold millions of
    bars. Repartitioning by `download_id` reduces that skew and is the only shuffle needed to
    reshape them.
    """
    repartitioned = downloads.withColumn("symbol", upper("symbol")).repartition(
        "download_id"
    )
    decoded = with_columns_once(
        repartitioned,
        {
            "read": from_json(
                _payload_with_checksum(), _VALUES_SCHEMA, _STRICT_JSON_OPTIONS
            )
        },
    )
    frame = get("read.values", 0)
    trailer = get("read.values", 1)

    def is_valid_header(header: Column) -> Column:
        dtypes = transform(array_compact(header), lambda part: schema_of_variant(part))
        all_strings = forall(dtypes, lambda dtype: dtype.isin("STRING", "VOID"))
        return array_size(header).between(1, 2) & all_strings

    is_single_value = col("read.bad").isNull() & (
        trailer["seal"].cast("string") == _payload_checksum()
    )
    has_index_and_data = frame["index"].isNotNull() & frame["data"].isNotNull()
    is_frame = (
        is_single_value & has_index_and_data & forall(frame["columns"], is_valid_header)
    )
    return decoded.select(
        *downloads.columns,
        frame["columns"].cast("array<array<string>>").alias("columns"),
        frame["index"].alias("index"),
        frame["data"].alias("data"),
        is_frame.eqNullSafe(True).alias("is_frame"),
    )


def _payload_with_checksum() -> Column:
    """Wrap the payload in a JSON array, followed by its checksum.

    Spark's parser ignores trailing content after a JSON value. The checksum (`seal`) is the second
    array element only if the entire payload is exactly one JSON value.
    """
    return concat(
        lit('{"values": ['),
        "payload",
        lit(', {"seal": '),
        _payload_checksum(),
        lit("}]}"),
    )


def _payload_checksum() -> Column:
    return xxhash64("payload").cast("string")


def _find_column_index(field: str) -> Column:
    """Return the zero-based index of the first eligible column matching `field`, or -1."""

    def matches(header: Column) -> Column:
        is_eligible = ~col("is_named") | (get(header, 1) == col("symbol"))
        return is_eligible & (get(header, 0) == field)

    return (array_position(transform("columns", matches), True) - 1).cast("int")
