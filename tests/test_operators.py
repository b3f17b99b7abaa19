"""Test skew-resistant operators against equivalent window functions and nested loops."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    lag,
    lit,
    percentile,
    rank,
    spark_partition_id,
)

from tests.comparison import assert_same_rows
from tests.rows import at, column, collect_records
from tillwise.operators import codebook, joins, ordering, sampling

JOIN_TOLERANCE = timedelta(minutes=15)


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark, many_ranges):
    rng = Random(1)
    rows = [
        (i, rng.choice(["hot"] * 6 + ["a", "z", None]), rng.randint(0, 40))
        for i in range(500)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "place bigint, key string, value bigint")


def test_preceding_totals_match_window_functions(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        "total": coalesce(F.sum("value").over(window), lit(0)),
        "peak": F.max("value").over(window),
    }
    value = col("value")
    actual_df = ordering.with_preceding_totals(
        skewed, ["place"], ["key"], {"total": value}, {"peak": value}
    )
    assert_same_rows(actual_df, skewed.withColumns(expected_cols))
    assert (
        actual_df.withColumn("task", spark_partition_id())
        .filter("key = 'hot'")
        .select("task")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("dense", [False, True])
def test_ranks_match_window_functions(skewed, dense):
    expected_rank = (dense_rank() if dense else rank()).over(
        Window.partitionBy("key").orderBy(desc("value"))
    )
    ranked_df = ordering.with_rank(skewed, "value", "rank", ["key"], dense)
    assert_same_rows(ranked_df, skewed.withColumn("rank", expected_rank.cast("bigint")))


def test_lags_cross_block_boundaries(skewed):
    lags = {"one": ("value", 1), "seven": ("value", 7)}
    window = Window.partitionBy("key").orderBy("place")
    expected_cols = {
        name: lag(*lag_args).over(window) for name, lag_args in lags.items()
    }
    lagged_df = ordering.with_lags(skewed, ["place"], lags, ["key"], block_rows=8)
    assert_same_rows(lagged_df.drop("position"), skewed.withColumns(expected_cols))


def test_positions_and_new_ids_have_no_gaps(spark, skewed):
    assert column(
        ordering.with_global_position(skewed, ["place"]), "position", "place"
    ) == list(range(500))
    assert column(ordering.with_new_ids(skewed, "id", spark.range(10)), "id") == list(
        range(10, 510)
    )


@pytest.mark.parametrize("level", [0, 0.5, 0.95, 1])
def test_cumulative_frequencies_give_exact_percentiles(skewed, level):
    actual_df = ordering.build_cumulative_frequencies(skewed, "value").agg(
        ordering.interpolate_value_at_rank("value", (1 - level) * 499)
    )
    assert actual_df.first()[0] == pytest.approx(
        skewed.agg(percentile("value", level)).first()[0]
    )


def test_range_join_and_totals_match_nested_loop(spark, many_ranges):
    rng = Random(2)
    probes = [
        (probe_id, rng.choice("ab"), at(minutes=rng.randint(0, 200)))
        for probe_id in range(120)
    ]
    facts = [
        (rng.choice("abc"), at(minutes=5 * rng.randint(0, 25)), rng.randint(1, 9))
        for _ in range(60)
    ]
    expected_amounts = {
        probe_id: [
            amount
            for fact_key, ts, amount in facts
            if fact_key == key and start <= ts <= start + JOIN_TOLERANCE
        ]
        for probe_id, key, start in probes
    }
    left_df = spark.createDataFrame(probes, "number int, key string, moment timestamp")
    right_df = spark.createDataFrame(facts, "key string, moment timestamp, amount int")

    joined_df = joins.join_forward_range(
        left_df,
        right_df.withColumnRenamed("moment", "later"),
        ["key"],
        "moment",
        "later",
        JOIN_TOLERANCE,
    )
    assert [
        (row["number"], row["amount"])
        for row in collect_records(joined_df, "number", "amount")
    ] == [
        (probe_id, amount)
        for probe_id, amounts in expected_amounts.items()
        for amount in sorted(amounts) or [None]
    ]
    measures_df = right_df.withColumn("peak", col("amount"))
    totals_df = joins.with_forward_range_totals(
        left_df, measures_df, ["key"], "moment", JOIN_TOLERANCE, ["amount"], ["peak"]
    )
    assert [
        (row["amount"], row["peak"]) for row in collect_records(totals_df, "number")
    ] == [
        (sum(amounts), max(amounts, default=None))
        for amounts in expected_amounts.values()
    ]


def test_label_encoding_uses_code_point_order_and_flags_unseen_values(
    spark, many_ranges
):
    train_df = spark.createDataFrame(
        [(label,) for label in ["b", "é", "B", "", "b", None]], "label string"
    )
    test_df = train_df.distinct().union(
        spark.createDataFrame([("new",)], "label string")
    )
    encoded_df = codebook.encode(
        test_df, codebook.fit_codebook(train_df, ["label"]), {"label": "number"}
    )
    assert dict(encoded_df.collect()) == {
        "": 0,
        "B": 1,
        "b": 2,
        "é": 3,
        None: -1,
        "new": -1,
    }


def test_sample_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sampled_ids = column(sampling.sample_exact(df, "id", 2000, seed=42), "id")
    assert len(set(sampled_ids)) == 2000
    assert all(
        abs(sum(key // 2000 == decile for key in sampled_ids) - 200) < 60
        for decile in range(10)
    )
    assert (
        column(sampling.sample_exact(df.repartition(3), "id", 2000, seed=42), "id")
        == sampled_ids
    )
    assert column(sampling.sample_exact(df, "id", 2000, seed=43), "id") != sampled_ids
    assert sampling.sample_exact(df.limit(5), "id", 2000, seed=42).count() == 5


def test_increasing_sample_fraction_only_adds_keys(spark):
    empty_sample, tenth_sample, half_sample, full_sample = (
        set(column(spark.range(5000).filter(sampling.is_sampled("id", fraction)), "id"))
        for fraction in (0, 0.1, 0.5, 1)
    )
    assert (
        set()
        == empty_sample
        < tenth_sample
        < half_sample
        < full_sample
        == set(range(5000))
    )
    assert abs(len(tenth_sample) - 500) < 85
    with pytest.raises(ValueError):
        sampling.is_sampled("id", 10)
