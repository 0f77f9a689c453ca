"""Check the generic operators against brute-force results on both the default and hot-key code paths."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_multiset, get_executed_plan, collect_sorted_rows
from tests.rows import create_df
from tillhouse.operators.bayes import classify
from tillhouse.operators.frequent import find_frequent_values
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.holds import with_hold_start
from tillhouse.operators.intervals import IntervalJoin
from tillhouse.operators.joins import (
    as_of_join,
    skew_aware_join,
    semi_join,
    null_safe_join,
)
from tillhouse.operators.picks import earliest_per_key, latest_per_key
from tillhouse.operators.sequences import MIN_BLOCK_ROWS, KeyOrder
from tillhouse.operators.wide_integers import shift_decimal_point, sum_wide_integers


@pytest.fixture(params=["plain", "in blocks"])
def either_path(request, configure):
    configure({MIN_BLOCK_ROWS: "1"} if request.param == "in blocks" else {})


def test_latest_and_earliest_per_key_keep_whole_row_including_nulls(spark):
    df = create_df(
        spark,
        "k string, t int, v string",
        [("a", 1, "x"), ("a", 2, None), (None, 1, None), (None, 2, "y")],
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["t"])) == [
        (None, 2, "y"),
        ("a", 2, None),
    ]
    assert collect_sorted_rows(earliest_per_key(df, ["k"], ["t"])) == [
        (None, 1, None),
        ("a", 1, "x"),
    ]


@pytest.mark.parametrize(
    ("keys", "inclusive", "backwards"),
    [(["k"], True, False), (["k"], False, True), ([], False, False)],
)
def test_running_aggregates(spark, either_path, keys, inclusive, backwards):
    rng = Random(1)
    data = [
        (
            rng.choice(["hot", None, str(rng.randrange(30))]),
            rng.randrange(4),
            n,
            rng.choice([None, rng.randrange(99)]),
        )
        for n in range(400)
    ]
    expected, values_by_key = Counter(), {}
    for row in sorted(data, key=lambda row: row[1:3], reverse=backwards):
        preceding_values = values_by_key.setdefault(row[0] if keys else None, [])
        values = [
            value
            for value in [*preceding_values, row[3] if inclusive else None]
            if value is not None
        ]
        expected[
            (*row, *((sum(values), max(values), values[-1]) if values else (None,) * 3))
        ] += 1
        preceding_values.append(row[3])

    df = create_df(spark, "k string, t int, n int, v int", data)
    value_col = F.col("v")
    key_order = KeyOrder(df, keys, ["t", "n"])
    assert (
        to_multiset(
            key_order.running(
                df,
                {"sum": value_col},
                {"max": value_col},
                {"last": value_col},
                inclusive,
                backwards,
            )
        )
        == expected
    )


def test_lag_and_lead_skip_blocks_emptied_by_filter(spark, either_path):
    df = spark.range(500).selectExpr("'hot' AS k", "id")
    key_order = KeyOrder(df, ["k"], ["id"])
    selected_ids = [3, 4, 250, 499]
    result_df = key_order.following(
        key_order.previous(df.filter(F.col("id").isin(selected_ids)), "before", "id"),
        "after",
        "id",
    )
    assert collect_sorted_rows(result_df.select("id", "before.id", "after.id")) == list(
        zip(selected_ids, [None, *selected_ids], [*selected_ids[1:], None])
    )


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            MIN_BLOCK_ROWS: "100",
        }
    )
    df = spark.range(60_000).selectExpr("IF(id % 10 > 0, 0, id) AS k", "0 AS t", "id")
    running_counts_df = KeyOrder(df, ["k"], ["t", "id"]).running(
        df, sums={"n": F.lit(1)}
    )
    partition_stats = (
        running_counts_df.groupBy(F.spark_partition_id())
        .agg(F.count("n"), F.max("n"))
        .collect()
    )
    assert max(stats[1] for stats in partition_stats) < 20_000
    assert max(stats[2] for stats in partition_stats) == df.filter("k = 0").count()


def test_aqe_splits_hot_key_joined_to_its_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS k", "id"
    )
    joined_df = skew_aware_join(
        df, df.groupBy("k").agg(F.min("id").alias("first")), ["k"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("k").agg(F.sum(F.col("id") - F.col("first")))
    )


def test_semi_join_returns_each_matching_row_once(spark):
    left_df = create_df(
        spark, "k string, n int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    right_df = create_df(spark, "k string", [("a",), ("a",), (None,)])
    assert collect_sorted_rows(semi_join(left_df, right_df, "k")) == [
        ("a", 1),
        ("a", 2),
    ]


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "k string", [("a",), (None,), ("",)])
    right_df = create_df(spark, "k string, v int", [(None, 1)])
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["k"])) == [(None, 1)]


def test_as_of_join(spark, either_path):
    rng = Random(2)
    rows = [
        (rng.choice(["hot", "hot", "a", "b", None]), rng.randrange(20), n)
        for n in range(150)
    ]
    versions = [
        (rng.choice(["hot", "a"]), rng.randrange(3, 20), n, rng.choice([n, None]))
        for n in range(60)
    ]

    def get_value_as_of(key, time):
        return max(
            ((t, n, v) for k, t, n, v in versions if k == key and t <= time),
            default=[None],
        )[-1]

    expected = Counter(
        (key, time, n, get_value_as_of(key, time)) for key, time, n in rows
    )
    left_df = create_df(spark, "k string, t int, id int", rows)
    right_df = create_df(spark, "k string, t int, n int, v int", versions)
    assert to_multiset(as_of_join(left_df, right_df, "k", "t", "id", "n")) == expected


def test_interval_join_has_inclusive_bounds_and_emits_each_pair_once(
    spark, either_path
):
    rng = Random(3)
    left_rows, right_rows = (
        [(rng.choice(["a", "b", None]), rng.randrange(-30, 30)) for _ in range(80)]
        for _ in "lr"
    )
    expected = Counter(
        (k, s, t)
        for k, s in left_rows
        for right_key, t in right_rows
        if k and k == right_key and s - 7 <= t <= s + 2
    )
    input_dfs = create_df(spark, "k string, s bigint", left_rows), create_df(
        spark, "k string, t bigint", right_rows
    )
    join = IntervalJoin("k", "s", "t", before_ms=7, after_ms=2)
    assert (
        to_multiset(join.pairs(*input_dfs))
        == to_multiset(join.pairs(*input_dfs, crowded=join.crowded_keys(*input_dfs)))
        == expected
    )


def test_interval_join_salts_each_side_by_its_largest_time_bucket(spark, configure):
    configure({MIN_BLOCK_ROWS: "10"})
    uniform_rows = [("steady", 10 * n) for n in range(50)]
    left_df = create_df(
        spark,
        "k string, s bigint",
        [("both", 0)] * 11 + [("left", 5)] * 900 + [(None, 0)] * 50 + uniform_rows,
    )
    right_df = create_df(
        spark,
        "k string, t bigint",
        [("both", 90)] * 30 + [("both", 0)] * 11 + [("left", 5)] * 10,
    )
    hot_keys_df = IntervalJoin("k", "s", "t", before_ms=7, after_ms=2).crowded_keys(
        left_df, right_df
    )
    assert collect_sorted_rows(hot_keys_df) == [("both", 2, 3), ("left", 64, 1)]


@pytest.mark.parametrize(("most_per_list", "span"), [(1000, 70), (20, 70), (5, 250)])
def test_with_hold_start_matches_sequential_scan(
    spark, either_path, most_per_list, span
):
    rng = Random(4)
    data = sorted(
        (rng.choice(["hot"] * 9 + ["a", "b"]), rng.randrange(span), n)
        for n in range(110)
    )
    expected = []
    for _, rows in groupby(data, key=lambda row: row[0]):
        hold_start = None
        for row in rows:
            hold_start = (
                row[1] if hold_start is None or row[1] >= hold_start + 5 else hold_start
            )
            expected.append((*row, hold_start))
    rows = create_df(spark, "k string, t bigint, n int", data)
    assert (
        collect_sorted_rows(with_hold_start(rows, "k", "t", 5, most_per_list))
        == expected
    )


def test_connected_components_on_long_chain_star_and_cycles(spark):
    chain = Random(5).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 140)],
        (7, 7),
        (8, 9),
        (9, 8),
        (8, None),
    ]
    expected = [
        (9, 8),
        *[(node, 100) for node in [*range(101, 140), 500]],
        *[(node, 1000) for node in range(1001, 1300)],
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a int, b int", edges))
        )
        == expected
    )


def test_page_rank_with_dangling_and_unreachable_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 1), (2, 3, 4), (4, 0, 1)]
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", edges)
    ranks_df = page_rank(
        spark.range(6).toDF("node"), edges_df, iterations=7, damping=0.85
    )
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        scores, abs=1e-11
    )
    assert collect_sorted_rows(
        page_rank(spark.range(2).toDF("node"), edges_df.limit(0), 2, 0.85)
    ) == [(0, 0.5), (1, 0.5)]


def test_frequent_values_stay_within_error_bounds_when_counter_capacity_is_exceeded(
    spark,
):
    rng = Random(6)
    values = [
        rng.choice([None, str(int(rng.paretovariate(0.6))), str(rng.random())])
        for _ in range(9000)
    ]
    df = create_df(
        spark,
        "a string, rare string, none string",
        [(value, "x" if value == "9" else None, None) for value in values],
    )
    frequent_values = {
        (row.kind, row.value): row
        for row in find_frequent_values(
            df.repartition(3), min_share=0.03, error=0.02
        ).collect()
    }

    exact_counts = Counter(filter(None, values))
    assert {
        ("a", value)
        for value, count in exact_counts.items()
        if count >= 0.03 * exact_counts.total()
    } < set(frequent_values)
    assert frequent_values.pop(("rare", "x")).estimate == exact_counts["9"]
    for (_, value), row in frequent_values.items():
        assert row.kind_total == exact_counts.total()
        assert 0 <= row.estimate - exact_counts[value] <= 0.02 * exact_counts.total()


def test_wide_integers_sum_exactly(spark):
    rng = Random(7)
    numbers = [2**256 - 1] * 50 + [
        rng.getrandbits(rng.randint(1, 256)) for _ in range(200)
    ]
    data = [
        ("big", rng.choice([str(number), hex(number), f"0x00{number:X}"]))
        for number in numbers
    ]
    data += [(None, text) for text in ("0x", "0X1", "-1", "1.5", " 1", "1\n", "")] + [
        ("small", None),
        ("small", "007"),
    ]
    sums_df = sum_wide_integers(
        create_df(spark, "k string, v string", data), ["k"], "v"
    )
    sums_df = sums_df.withColumn("units", shift_decimal_point("total", 18))
    integer_part, fractional_part = divmod(sum(numbers), 10**18)
    assert collect_sorted_rows(sums_df) == [
        (None, 7, 7, "0", "0." + "0" * 18),
        ("big", 250, 0, str(sum(numbers)), f"{integer_part}.{fractional_part:018}"),
        ("small", 2, 0, "7", "0." + "0" * 17 + "7"),
    ]


def test_classifier_predicts_from_features_and_falls_back_to_majority_class(spark):
    samples_df = create_df(
        spark, "id int, label string", list(enumerate([*"aaabbbb", None, None, None]))
    )
    feature_rows = [(n, "red" if n < 3 else "blue", 1) for n in range(7)] + [
        (7, "red", 2),
        (8, "unseen", 5),
    ]
    features_df = create_df(spark, "id int, feature string, weight int", feature_rows)
    assert [
        row[-1]
        for row in collect_sorted_rows(classify(samples_df, features_df, "id", "abc"))
    ] == [*"aaabbbbabb"]
    unlabelled_predictions_df = classify(
        samples_df.filter("label IS NULL"), features_df, "id", "abc"
    )
    assert [row[-1] for row in collect_sorted_rows(unlabelled_predictions_df)] == [
        *"aaa"
    ]
