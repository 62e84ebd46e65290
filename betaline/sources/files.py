"""Readers for text file sources: the sector CSV and date-partitioned bar files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    from_csv,
    length,
    lit,
    nullif,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from betaline.operators.columns import with_columns_once

CORRUPT_RECORD_COL = "unreadable_line"
LANDED_FIELDS_DDL = (
    "row_id bigint, symbol string, date string, "
    "open string, high string, low string, close string, volume string"
)

# RFC 4180 with a header: a quote is escaped by doubling it.
CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8"}

_LINE_BREAK_ESCAPES = {"\n": r"\n", "\r": r"\r"}


def read_sector_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the sector CSV. It is maintained manually, so malformed lines fail fast to be fixed.

    An empty name or weight is null. A symbol is null only if omitted; `""` stays an empty string.
    """
    # A null marker that never occurs lets Spark distinguish quoted empty fields from missing ones.
    options = {
        "multiLine": "true",
        "nullValue": "\0",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    reader = spark.read.schema(
        "symbol string, sector_name string, approx_weight_pct string"
    )
    return (
        reader.options(**CSV_OPTIONS, **options)
        .csv(path)
        .withColumns(
            {
                "sector_name": nullif("sector_name", lit("")),
                "approx_weight_pct": nullif("approx_weight_pct", lit("")).cast(
                    "double"
                ),
            }
        )
    )


def stream_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the `*.csv` and `*.json` bar files under `<landing_dir>/fetch_date=<day>/`.

    Each line is one record, which isolates corrupt records and keeps large files splittable. CSV
    values must therefore be escaped as in `escape_line_breaks`. Values remain strings. Lines that
    cannot be parsed are kept in `CORRUPT_RECORD_COL`.
    """
    record_schema = f"{LANDED_FIELDS_DDL}, {CORRUPT_RECORD_COL} string"
    permissive_options = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COL}

    def read_stream(extension: str, file_format: str, schema: str) -> DataFrame:
        return (
            spark.readStream.schema(f"{schema}, fetch_date date")
            .options(**permissive_options, pathGlobFilter=f"*.{extension}")
            # By default, Spark ignores files modified more than a week before the newest one.
            .option("maxFileAge", "36500d")
            .load(landing_dir, format=file_format)
            .withColumn("source_format", lit(extension))
        )

    line, record = col("value"), col("record")
    row_id, *string_cols = StructType.fromDDL(LANDED_FIELDS_DDL).names
    unquoted = replace(line, lit('"'))
    has_unclosed_quote = (length(line) - length(unquoted)) % 2 == 1
    header = ",".join([row_id, *string_cols])
    lines_df = read_stream("csv", "text", "value string").filter(
        ~unquoted.isin(header, "")
    )
    parsed_df = with_columns_once(
        lines_df,
        {"record": from_csv(line, record_schema, CSV_OPTIONS | permissive_options)},
    )
    return parsed_df.select(
        record[row_id].alias(row_id),
        *(_unescape_line_breaks(record[name]).alias(name) for name in string_cols),
        when(has_unclosed_quote | record[CORRUPT_RECORD_COL].isNotNull(), line).alias(
            CORRUPT_RECORD_COL
        ),
        "fetch_date",
        "source_format",
    ).unionByName(read_stream("json", "json", record_schema))


def escape_line_breaks(value: Column) -> Column:
    r"""Escape a value for a landing CSV: double backslashes and write line breaks as `\n` and `\r`."""
    for raw, escaped in {"\\": "\\\\", **_LINE_BREAK_ESCAPES}.items():
        value = replace(value, lit(raw), lit(escaped))
    return value


def _unescape_line_breaks(value: Column) -> Column:
    def unescape(part: Column) -> Column:
        for raw, escaped in _LINE_BREAK_ESCAPES.items():
            part = replace(part, lit(escaped), lit(raw))
        return part

    unescaped = array_join(transform(split(value, r"\\\\"), unescape), "\\")
    return when(value.contains("\\"), unescaped).otherwise(value)
