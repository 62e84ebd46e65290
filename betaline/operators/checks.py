"""Declarative data quality checks, evaluated in Spark and summarized in one small report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)


class DataQualityError(RuntimeError):
    """Raised when a data quality problem must stop the job."""


@dataclass(frozen=True)
class DataQualityChecks:
    """Data quality checks for one model.

    `not_null` lists non-nullable columns. `unique` maps a label to a SQL expression that must be
    unique. `accepted_values` maps a column to its allowed values. The last two ignore nulls.
    """

    model: str
    not_null: Sequence[str] = ()
    unique: Mapping[str, str] = field(default_factory=dict)
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per check: `model`, `test`, `column_name`, `violations` and `passed`."""
        results = [
            _check_unique(df, label, sql_expr)
            for label, sql_expr in self.unique.items()
        ]
        results += [
            _check_accepted_values(df, *constraint)
            for constraint in self.accepted_values.items()
        ]
        if self.not_null:
            results.append(_check_not_null(df, self.not_null))
        return combine_reports(*results).select(
            lit(self.model).alias("model"),
            "*",
            (col("violations") == 0).alias("passed"),
        )


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Union multiple reports by column name."""
    return reduce(DataFrame.unionByName, reports)


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in the report passed."""
    return report.filter(~col("passed")).isEmpty()


def require_rows(df: DataFrame, message: str) -> None:
    """Raise `DataQualityError` if `df` is empty."""
    if df.isEmpty():
        raise DataQualityError(message)


def require_no_rows(violations: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with an example row if `violations` is not empty."""
    example = violations.first()
    if example is not None:
        raise DataQualityError(f"{message} For example: {example.asDict()}")


def _check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts = {column: count_if(col(column).isNull()) for column in columns}
    return _build_check_report(df, "not_null", null_counts)


def _check_unique(df: DataFrame, label: str, sql_expr: str) -> DataFrame:
    value_counts = df.groupBy(expr(sql_expr).alias("value")).count()
    return _build_check_report(
        value_counts, "unique", {label: F.count(when(col("count") > 1, col("value")))}
    )


def _check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    invalid_rows = df.filter(~col(column).isin(*accepted_values))
    return _build_check_report(
        invalid_rows, "accepted_values", {column: count_distinct(column)}
    )


def _build_check_report(
    df: DataFrame, check_name: str, violation_counts: Mapping[str, Column]
) -> DataFrame:
    """Evaluate all violation counts in one pass and return a report row for each."""
    entries = (
        struct(lit(label).alias("column_name"), count.alias("violations"))
        for label, count in violation_counts.items()
    )
    totals = df.agg(array(*entries).alias("entries"))
    return totals.select(lit(check_name).alias("test"), inline("entries"))
