"""Incremental updates match a full rebuild and avoid unnecessary writes."""

import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from betaline.marts.backfill import compute_nightly_betas
from betaline.marts.volatility import latest_betas
from tests.support import assert_same_rows, day, make_df, moment

KEY = ["symbol", "date"]


def build_change_log(*changes):
    rows = [
        (
            change_id,
            symbol,
            day(day_offset),
            moment("12:00"),
            weight is None,
            "Fuels",
            weight,
        )
        for change_id, (symbol, day_offset, weight) in enumerate(changes)
    ]
    return make_df("metadata_changes", rows)


def generate_random_closes(rng, count):
    """Generate closing prices, some null, for a few funds on random weeks over ten years."""
    keys = {
        (rng.choice(["SPY", "SPY", *"ABC"]), rng.randrange(520)) for _ in range(count)
    }
    return [
        (symbol, day(7 * week), rng.choice([None, *range(40, 50)]))
        for symbol, week in sorted(keys)
    ]


def test_nightly_betas_are_point_in_time_correct():
    rng, latest_closes, expected_dfs = random.Random(5), {}, []
    nightly_batches = [generate_random_closes(rng, count) for count in (900, 300, 300)]
    for night, closes in enumerate(nightly_batches):
        latest_closes |= {(symbol, date): close for symbol, date, close in closes}
        bars_df = make_df(
            "symbol string, date date, close double",
            [(*k, v) for k, v in latest_closes.items()],
        )
        expected_dfs.append(
            latest_betas(bars_df, window=4).withColumn("night", lit(day(night)))
        )
    rows = [
        (*bar, moment("02:30", n), n)
        for n, closes in enumerate(nightly_batches)
        for bar in closes
    ]
    schema = "symbol string, date date, close double, fetched_at timestamp_ntz, row_id bigint"
    result_df = compute_nightly_betas(
        make_df(schema, rows), [*map(day, range(3))], window=4
    ).drop("final_beta")
    assert_same_rows(
        result_df,
        expected_dfs[0]
        .union(expected_dfs[1])
        .union(expected_dfs[2])
        .select(result_df.columns),
    )
