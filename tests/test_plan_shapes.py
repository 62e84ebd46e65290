"""Tests for the physical plan properties that keep the core jobs fast on large tables."""

import re

import pytest

from betaline.forecasting.trend import walk_forward_errors
from betaline.marts.risk_reward import build_risk_reward_mart, with_stored_beta
from betaline.marts.volatility import drop_null_betas
from betaline.plans import tables
from betaline.plans.inputs import InputTables
from betaline.queries import get_all_queries
from betaline.session import materialize
from tests.support import configured

# The JVM does not JIT-compile larger methods, and interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def inputs(spark, sample_market):
    return InputTables(spark, sample_market)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    with configured({"spark.sql.adaptive.enabled": "false"}):
        yield explain


def test_betas_use_column_pruning_and_predicate_pushdown(inputs, plan_of):
    plan = plan_of(inputs.betas(), "formatted")
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<symbol:string,date:date,close:double>"
    }
    assert plan.count("PushedFilters: [IsNotNull(symbol), IsNotNull(date)]") == 2


def test_bars_are_deduplicated_map_side_before_first_shuffle(inputs, plan_of):
    assert "partial_max" in plan_of(inputs.closes()).split("Exchange")[-1]
    assert "WindowGroupLimit" in plan_of(inputs.bars()).split("Exchange")[-1]


def test_per_symbol_windows_share_one_shuffle_and_sort(inputs, plan_of):
    fund_plan = plan_of(inputs.betas()).split("BroadcastExchange")[0]
    assert (fund_plan.count("Exchange"), fund_plan.count("Sort ")) == (2, 1)


def test_walk_forward_errors_use_one_scan_shuffle_and_sort(inputs, plan_of):
    plan = plan_of(walk_forward_errors(materialize(inputs.betas())))
    assert [plan.count(operator) for operator in ("FileScan", "Exchange", "Sort ")] == [
        1,
        1,
        1,
    ]


def test_stored_beta_join_and_windows_share_one_shuffle(inputs, plan_of):
    closes_with_beta_df = with_stored_beta(
        materialize(inputs.closes()), materialize(inputs.betas())
    )
    plan = plan_of(
        build_risk_reward_mart(closes_with_beta_df, inputs.table("sector_metadata"))
    )
    assert plan.count("Exchange hash") == 1 and "SortMergeJoin" not in plan


def test_join_with_unwritten_table_is_eliminated(inputs, warehouse, plan_of):
    unmatched_df = inputs.closes().join(
        warehouse.read(tables.RAW), ["symbol", "date"], "left_anti"
    )
    assert "Join" not in plan_of(unmatched_df)


def test_feed_parsing_evaluates_each_regex_once(inputs, plan_of):
    assert plan_of(inputs.deliveries()).count("RLIKE") == 6


def test_large_sector_table_join_does_not_reshuffle_betas(inputs, plan_of):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        betas_plan = plan_of(inputs.betas())
        impacts_plan = plan_of(inputs.impacts())
    assert (
        impacts_plan.count("BroadcastExchange")
        == betas_plan.count("BroadcastExchange")
        == 1
    )
    assert impacts_plan.count("Exchange hash") == betas_plan.count("Exchange hash") + 1


@pytest.mark.parametrize(
    "name",
    [
        "beta_heatmap",
        "weight_vs_influence",
        "quadrant_transitions",
        "multi_window_beta",
        "rolling_risk_split",
        "adjusted_log_beta",
        "refresh_diff",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_market, plan_of, name):
    code = plan_of(get_all_queries()[name](spark, sample_market), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_beta_filter_does_not_recompute_window_sums(inputs, plan_of):
    unfiltered_plan = plan_of(inputs.betas())
    filtered_plan = plan_of(drop_null_betas(inputs.betas()))
    assert filtered_plan.count("coalesce") == unfiltered_plan.count("coalesce")
