"""Tests comparing the generic operators with brute-force results across many partitions."""

import datetime
import math
import random
import statistics
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col

from betaline.operators.as_of import join_as_of_date, join_as_of_timestamp
from betaline.operators.changes import apply_changes, compare_rows, extract_changes
from betaline.operators.checks import (
    DataQualityChecks,
    DataQualityError,
    all_passed,
    require_no_rows,
)
from betaline.operators.columns import with_columns_once
from betaline.operators.components import connected_components
from betaline.operators.median import exact_median
from betaline.operators.ranking import (
    with_row_number,
    with_running_max,
    with_running_sum,
)
from betaline.operators.rolling import (
    with_exponential_sums,
    with_rolling_sums,
    with_smallest_preceding,
)
from betaline.operators.series import symbol_window, with_streak
from betaline.operators.tiles import assign_hash_blocks, map_tiles
from tests.support import (
    LARGE_DATA_CONF,
    configured,
    day,
    make_df,
    moment,
    collect_sorted_rows,
    series,
)


@pytest.fixture(autouse=True)
def many_tasks():
    with configured(LARGE_DATA_CONF):
        yield


@pytest.fixture
def dice():
    return random.Random(1)


def collect_values_by_date(df, column):
    return [value for _, value in collect_sorted_rows(df, "date", column)]


@pytest.mark.parametrize("lengths", [(1,), (13,), (91,), (5, 14, 30, 100)])
def test_rolling_sums_skip_nulls_and_count_rows(dice, lengths):
    values = [
        None if 40 < i < 60 or i < 3 else float(dice.randint(-9, 9)) for i in range(150)
    ]
    window_sizes = {f"last_{length}": length for length in lengths}
    sums_df = with_rolling_sums(
        series("x", A=values), symbol_window(), {"x": col("x")}, window_sizes
    )
    for name, length in window_sizes.items():
        windows = [
            values[max(0, end - length) : end] for end in range(1, len(values) + 1)
        ]
        non_null_windows = [
            [value for value in window if value is not None] for window in windows
        ]
        expected = [
            (len(w), sum(non_null) if non_null else None)
            for w, non_null in zip(windows, non_null_windows)
        ]
        assert collect_values_by_date(sums_df, name) == expected


@pytest.mark.parametrize("wild", [1e200, math.inf, math.nan])
def test_outlier_only_affects_windows_that_contain_it(dice, wild):
    values = [dice.gauss(0, 1) for _ in range(200)]
    df = series("x", A=values, B=[*values[:20], wild, *values[21:]])
    sums_df = with_rolling_sums(df, symbol_window(), {"x": col("x")}, {"sums": 91})
    baseline_sums, outlier_sums = (
        collect_values_by_date(sums_df.filter(col("symbol") == s), "sums.x")
        for s in "AB"
    )
    assert [i for i in range(200) if baseline_sums[i] != outlier_sums[i]] == list(
        range(20, 111)
    )


def test_smallest_preceding_keeps_duplicate_values(dice):
    values = [float(dice.randint(0, 15)) for _ in range(60)]
    result_df = with_smallest_preceding(
        series("x", A=values), symbol_window(), "x", 23, 5, "least"
    )
    assert collect_values_by_date(result_df, "least") == [
        sorted(values[i - 23 : i])[:5] for i in range(23, 60)
    ]


def test_exponential_sums_stay_accurate_when_weights_exceed_float_range(dice):
    values = [dice.random() for _ in range(700)] + [0.0] * 250
    sums_df = with_exponential_sums(
        series("x", A=values), {"total": col("x")}, decay=0.1
    )
    expected = list(accumulate(values, lambda acc, value: 0.1 * acc + value))
    assert collect_values_by_date(sums_df, "total") == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_streak_counts_consecutive_equal_values():
    df = series("x", A=[1.0, 1.0, None, None, 1.0, 2.0, 2.0, 2.0])
    assert collect_values_by_date(
        with_streak(df, symbol_window(), col("x"), "n"), "n"
    ) == [1, 2, 1, 2, 1, 1, 2, 3]


def test_as_of_date_join_is_inclusive_without_lookahead():
    states_df = make_df(
        "symbol string, since date, state int", [("A", day(1), 1), ("A", day(3), None)]
    )
    joined_df = join_as_of_date(
        series("x", A=[0.0] * 5, B=[0.0] * 2), states_df, ["symbol"], "since"
    )
    actual = [
        state
        for _, _, state in collect_sorted_rows(joined_df, "symbol", "date", "state")
    ]
    assert actual == [None, 1, 1, None, None, None, None]


def test_as_of_timestamp_join_matches_only_within_same_day(dice):
    def random_timestamp():
        return moment("23:59:50") + datetime.timedelta(
            milliseconds=250 * dice.randrange(80)
        )

    event_times = [random_timestamp() for _ in range(100)] + [
        moment("00:00:05", 1)
    ] * 100
    state_times = {random_timestamp() for _ in range(12)}
    events_df = make_df("at timestamp_ntz", [(ts,) for ts in event_times])
    states_df = make_df("since timestamp_ntz", [(ts,) for ts in state_times])
    expected = [
        (
            event_ts,
            max(
                (
                    s
                    for s in state_times
                    if s <= event_ts and s.date() == event_ts.date()
                ),
                default=None,
            ),
        )
        for event_ts in sorted(event_times)
    ]
    assert (
        collect_sorted_rows(join_as_of_timestamp(events_df, states_df, "at", "since"))
        == expected
    )


def test_row_number_and_running_max_continue_across_partitions(dice):
    groups = {
        "hot": [dice.random() for _ in range(300)],
        None: [0.5, 0.1, 0.9],
        "one": [0.2],
    }
    df = make_df(
        "key string, at int, x double",
        [(key, i, x) for key, values in groups.items() for i, x in enumerate(values)],
    )
    numbered_df = with_row_number(df, ["key"], ["at"], "position")
    result_df = with_running_max(numbered_df, ["key"], ["at"], col("x"), "best")
    assert set(collect_sorted_rows(result_df, "key", "at", "position", "best")) == {
        (key, i, i + 1, running_max)
        for key, values in groups.items()
        for i, running_max in enumerate(accumulate(values, max))
    }


def test_running_sum_continues_across_partitions(dice):
    values = [dice.randint(-9, 9) for _ in range(500)]
    df = make_df("at int, x int", enumerate(values))
    result_df = with_running_sum(df, [], ["at"], col("x"), "total")
    assert collect_sorted_rows(result_df, "at", "total") == list(
        enumerate(accumulate(values))
    )


def test_exact_median_is_correct_after_multiple_refinement_passes(dice):
    groups = {
        "even": [dice.lognormvariate(0, 3) for _ in range(30_000)],
        "odd": [dice.gauss(0, 1) for _ in range(2001)],
        "ties": [float(dice.randint(0, 2)) for _ in range(3000)],
        "two values": [0.0, 1e9] * 500,
        "single": [7.0],
    }
    df = make_df(
        "key string, x double", [(key, x) for key, xs in groups.items() for x in xs]
    )
    medians_df = exact_median(df, ["key"], "x", "median", max_candidates=1)
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(medians_df.collect()) == pytest.approx(expected, rel=1e-15)


def test_connected_components_resolve_long_chains_per_group(dice):
    chain = dice.sample(range(40), 40)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("star", 99, leaf) for leaf in range(5, 30)] + [
        ("star", 1, 2),
        ("star", 3, 3),
    ]
    components_df = connected_components(
        make_df("g string, a int, b int", edges), ["g"], "a", "b"
    )
    assert collect_sorted_rows(components_df, "g", "node", "component") == [
        *(("chain", node, 0) for node in range(1, 40)),
        ("star", 2, 1),
        *(("star", node, 5) for node in [*range(6, 30), 99]),
    ]


def test_map_tiles_covers_each_pair_in_a_group_exactly_once():
    def generate_pairs(left, right):
        for a in left["member"].to_pylist():
            others = [
                b for b in right["member"].to_pylist() if left is not right or a < b
            ]
            yield {"a": [min(a, b) for b in others], "b": [max(a, b) for b in others]}

    df = make_df("g int, member int", [(member // 20, member) for member in range(23)])
    blocked_df = assign_hash_blocks(df, ["g"], "member", block_size=3)
    pairs_df = map_tiles(blocked_df, ["g"], "member", generate_pairs, "a int, b int")
    assert collect_sorted_rows(pairs_df) == [
        *combinations(range(20), 2),
        *combinations(range(20, 23), 2),
    ]


def test_applying_diff_to_old_snapshot_reproduces_new_snapshot():
    old_df = make_df(
        "key int, x double", [(1, None), (2, 1.0), (3, None), (4, math.nan)]
    )
    new_df = make_df(
        "key int, x double", [(1, None), (2, None), (4, math.nan), (5, None)]
    )
    diff_df = compare_rows(new_df, old_df, ["key"])
    actions = [action for _, action in collect_sorted_rows(diff_df, "key", "action")]
    assert actions == ["unchanged", "updated", "deleted", "unchanged", "inserted"]
    assert repr(
        collect_sorted_rows(apply_changes(old_df, extract_changes(diff_df), ["key"]))
    ) == repr(collect_sorted_rows(new_df))


def test_with_columns_once_matches_with_columns():
    df = make_df("a int, b int", [(1, 2), (None, None)])
    columns = {"a": col("b") + 1, "c": col("a") * 10}
    result_df = with_columns_once(df, columns)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["a", "b", "c"],
        collect_sorted_rows(df.withColumns(columns)),
    )


def test_checks_count_nulls_per_row_and_other_violations_per_distinct_value():
    checks = DataQualityChecks(
        "model",
        ("id", "kind"),
        {"id": "id", "pair": "concat(id, kind)"},
        {"kind": ("a", "b")},
    )
    invalid_rows = [
        (1, "a"),
        (1, "x"),
        (1, "x"),
        (2, "y"),
        (2, None),
        (None, "a"),
        (None, "a"),
    ]
    report_df = checks.report(make_df("id int, kind string", invalid_rows))
    assert collect_sorted_rows(
        report_df, "test", "column_name", "violations", "passed"
    ) == [
        ("accepted_values", "kind", 2, False),
        ("not_null", "id", 2, False),
        ("not_null", "kind", 1, False),
        ("unique", "id", 2, False),
        ("unique", "pair", 1, False),
    ]
    assert all_passed(
        checks.report(make_df("id int, kind string", [(1, "a"), (2, "b")]))
    )


def test_require_no_rows_includes_sample_row_in_error():
    with pytest.raises(DataQualityError, match="Repeats. For example: {'id': 7}"):
        require_no_rows(make_df("id int", [(7,)]), "Repeats.")
