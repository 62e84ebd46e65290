"""Input tables, each stored as `<name>.parquet` and always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "bar_feed": (
        "row_id bigint, fetched_at timestamp_ntz, symbol string, date string, "
        "open string, high string, low string, close string, volume string"
    ),
    "market_data": (
        "symbol string, date date, open double, close double, low double, high double, "
        "volume bigint"
    ),
    "sector_metadata": "symbol string, sector_name string, approx_weight_pct double",
    "watchlists": "list_id bigint, symbols string",
    "download_frames": (
        "download_id bigint, symbol string, run_date date, attempt int, payload string, "
        "error string"
    ),
    "forecast_feed": (
        "series string, ts timestamp_ntz, forecast double, lower_bound double, "
        "upper_bound double, run_date date"
    ),
    "intraday_trades": (
        "trade_id bigint, symbol string, traded_at timestamp_ntz, received_at timestamp_ntz, "
        "price double, shares bigint"
    ),
    "metadata_changes": (
        "change_id bigint, symbol string, effective_date date, recorded_at timestamp_ntz, "
        "is_deleted boolean, sector_name string, approx_weight_pct double"
    ),
    "corporate_actions": (
        "action_id bigint, symbol string, ex_date date, kind string, amount double"
    ),
    "macro_releases": "indicator string, period_end date, released_on date, reading double",
    "regime_labels": "date date, regime string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only when its path is a glob.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
