"""Compare data profiles that cannot be expressed in SQL with a plain Python reference."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from spendloom import Layout
from spendloom.operators import grain, sketches
from spendloom.queries import profiles
from tests.support.plain_amounts import round_to_cents
from tests.support.tables import assert_rows, frame, collect_rows, read_rows


def greedy_grain(rows, key, candidates):
    def count_distinct(columns):
        return len({tuple(row[name] for name in columns) for row in rows})

    grain_columns = [key]
    while True:
        yield len(grain_columns) - 1, grain_columns[-1], count_distinct(
            grain_columns
        ), len(rows) - count_distinct(grain_columns)
        best_column = max(
            sorted(candidates), key=lambda name: count_distinct([*grain_columns, name])
        )
        if count_distinct([*grain_columns, best_column]) == count_distinct(
            grain_columns
        ):
            return
        grain_columns.append(best_column)


def test_grain_discovery_matches_greedy_search(spark, rough_data):
    rows = read_rows(rough_data, "spend_raw")
    expected = greedy_grain(rows, "key_value", Layout.of(rows[0]).descriptive)
    assert_rows(profiles.grain_discovery(spark, rough_data), expected)


def test_grain_discovery_counts_null_as_distinct_and_breaks_ties_by_name(
    spark, either_scale
):
    rows = [
        (None, "", "", "x"),
        (None, None, None, "x"),
        (None, None, None, "x"),
        ("k", "1", "2", "3"),
    ] * 4
    grain_df = grain.discover_grain(
        frame(spark, "key string, b string, a string, c string", rows),
        "key",
        ["b", "a", "c"],
    )
    assert_rows(grain_df, [(0, "key", 2, 14), (1, "a", 3, 13)])


def test_cardinality_estimates_are_within_tolerance(spark, medium_data):
    rows = read_rows(medium_data, "spend_raw")
    profile = collect_rows(profiles.approx_column_cardinality(spark, medium_data))

    assert sorted(name for name, *_ in profile) == sorted(rows[0])
    for name, n_non_null, estimate in profile:
        values = [row[name] for row in rows if row[name] is not None]
        assert n_non_null == len(values)
        assert abs(estimate - len(set(values))) <= max(2, 0.03 * len(set(values)))


def test_cardinality_counts_empty_string_but_not_null(spark):
    df = frame(spark, "a string, b string", [("", None), (" ", None), ("", None)])
    assert_rows(sketches.estimate_column_cardinality(df), [("a", 3, 2), ("b", 0, 0)])


def test_quantiles_are_observed_values_within_rank_tolerance(spark, rough_data):
    rows = read_rows(rough_data, "spend_raw")
    profile = collect_rows(profiles.approx_amount_quantiles(spark, rough_data))

    assert len(profile) == 28
    for measure, year, n_values, *estimates, max_value in profile:
        values = sorted(
            value
            for row in rows
            if (value := round_to_cents(row[f"{measure}_{year}"]) or 0) > 0
        )
        assert (n_values, max_value) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * n_values) for rank in ranks)
                <= 0.002 * n_values + 1
            )


def test_quantiles_preserve_cents_beyond_double_precision(spark):
    base = Decimal("9000000000000000.01")
    count = 200_000
    amount = (F.col("id") + base).cast("string")
    df = spark.range(count).select(
        amount.alias("pim_2024"), F.lit("-1").alias("pia_2024")
    )
    pia_row, pim_row = sorted(collect_rows(sketches.estimate_amount_quantiles(df)))

    assert pia_row == ("pia", 2024, 0, None, None, None, None)
    for quantile, estimate in zip((0.5, 0.9, 0.99), pim_row[3:6]):
        assert (estimate - base) % 1 == 0
        assert abs(float(estimate - base) - quantile * count) <= 0.002 * count


def test_frequent_keys_are_returned_with_exact_counts(spark, medium_data):
    rows = read_rows(medium_data, "spend_raw")
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in ("key_value", "sec_ejec", "act_proy", "componente")
    )
    expected = [
        (name, value, n)
        for (name, value), n in counts.items()
        if value is not None and n * 1000 >= len(rows)
    ]
    assert_rows(profiles.approx_frequent_keys(spark, medium_data), expected)


def test_frequent_value_at_threshold_is_found_in_high_cardinality_column(spark):
    key = F.when(F.col("id") % 100 == 0, "often").otherwise(F.col("id").cast("string"))
    df = spark.range(0, 50_000, 1, 13).select(key.alias("key"))
    assert_rows(
        sketches.find_frequent_values(df, ["key"], one_in=100), [("key", "often", 500)]
    )
