"""Out-of-sample backtests of risk metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lag,
    log,
    percentile,
    row_number,
    try_divide,
    var_pop,
    when,
    year,
)

from betaline.functions.numeric import varies
from betaline.market import BENCHMARK, BETA_WINDOW
from betaline.marts.returns import (
    get_benchmark_returns,
    drop_null_returns,
    join_benchmark_returns,
)
from betaline.marts.volatility import with_rolling_metrics
from betaline.operators.series import symbol_window, join_calendar
from betaline.risk.tails import compute_historical_value_at_risk

# 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_CRITICAL_VALUE = 3.841459


def with_prior_beta(
    returns: DataFrame, benchmark: str = BENCHMARK, window: int = BETA_WINDOW
) -> DataFrame:
    """Return non-null return pairs with `prior_beta` from the full window ending one row earlier."""
    metrics_df = with_rolling_metrics(
        join_benchmark_returns(returns, benchmark), symbol_window(), window
    )
    has_full_window = row_number().over(symbol_window()) > window
    prior_beta = when(has_full_window, lag("rolling_beta").over(symbol_window())).alias(
        "prior_beta"
    )
    return metrics_df.select(
        "symbol", "date", "fund_return", "market_return", prior_beta
    ).dropna()


def compute_hedge_effectiveness(
    returns: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute the fraction of variance removed by shorting the benchmark, per fund and year.

    Compares two hedge ratios: the previous day's beta and 1:1. A negative value means the hedge
    added risk; both are null for a fund with constant returns. `days` is the number of
    observations in each group.
    """
    fund_return = col("fund_return")
    market_return = col("market_return")

    def compute_variance_reduction(hedge_ratio: Column | int) -> Column:
        variance_ratio = try_divide(
            var_pop(fund_return - hedge_ratio * market_return), var_pop(fund_return)
        )
        return when(varies(fund_return), 1 - variance_ratio)

    return (
        with_prior_beta(returns, benchmark)
        .groupBy("symbol", year("date").alias("year"))
        .agg(
            F.count("*").alias("days"),
            compute_variance_reduction(col("prior_beta")).alias("removed_by_beta"),
            compute_variance_reduction(1).alias("removed_one_for_one"),
        )
    )


def compute_stress_returns(
    returns: DataFrame, worst_share: float = 0.05, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compare each fund's mean actual and beta-implied returns on the benchmark's worst days.

    A negative `shortfall` means the fund does worse under market stress than its beta implies.
    """
    market_df = get_benchmark_returns(drop_null_returns(returns), benchmark)
    threshold = market_df.select(percentile("market_return", worst_share)).scalar()
    stress_days = market_df.filter(col("market_return") <= threshold).select("date")
    actual = avg("fund_return")
    implied = avg(col("prior_beta") * col("market_return"))
    return (
        join_calendar(with_prior_beta(returns, benchmark), stress_days)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("stress_days"),
            actual.alias("mean_return"),
            implied.alias("implied_return"),
            (actual - implied).alias("shortfall"),
        )
    )


def run_kupiec_test(returns: DataFrame, history: int = 100, tail: int = 5) -> DataFrame:
    """Run Kupiec's (1995) proportion-of-failures test on each fund's value at risk (VaR).

    `verdict` is 'too_low' if VaR is breached too often, 'too_high' if it is breached too
    rarely, and 'sound' otherwise.
    """
    expected_rate = tail / (history + 1)
    days, breaches = col("days"), col("breaches")

    def compute_lr_term(count: Column, probability: float) -> Column:
        return when(count > 0, 2 * count * log(count / (days * probability))).otherwise(
            0.0
        )

    verdict = (
        when(col("statistic") <= _CHI_SQUARED_CRITICAL_VALUE, "sound")
        .when(breaches > days * expected_rate, "too_low")
        .otherwise("too_high")
    )
    statistic = compute_lr_term(breaches, expected_rate) + compute_lr_term(
        days - breaches, 1 - expected_rate
    )
    return (
        compute_historical_value_at_risk(returns, history, tail)
        .groupBy("symbol")
        .agg(F.count("*").alias("days"), count_if("breached").alias("breaches"))
        .withColumns({"breach_rate": breaches / days, "statistic": statistic})
        .withColumn("verdict", verdict)
    )
