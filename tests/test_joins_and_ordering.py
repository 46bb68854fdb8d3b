import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendloom.operators.components import find_component_roots
from spendloom.operators.joins import lookup_join, null_safe_lookup_join
from spendloom.operators.ordering import (
    cluster_by,
    preview,
    sort_report,
    with_surrogate_ids,
    with_rank,
)
from spendloom.runtime import BROADCAST_BYTES, ROWS_PER_TASK, session_setting
from tests.support.tables import assert_rows, frame, collect_rows

SKEWED_ROWS = [
    (index, key)
    for index, key in enumerate(["hot"] * 40 + [None] * 20 + ["lost"] * 20 + ["cold"])
]
NAMES = {"hot": "H", "cold": "C", "unused": "U", None: "N"}


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, either_scale, how):
    skewed_df = frame(spark, "id int, key string", SKEWED_ROWS)
    lookup_df = frame(spark, "key string, name string", NAMES.items())
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_rows(
        joined_df,
        collect_rows(skewed_df.join(lookup_df, "key", how).select(joined_df.columns)),
    )


def test_null_safe_lookup_join_matches_null_keys(spark, either_scale):
    skewed_df = frame(spark, "id int, key string", SKEWED_ROWS)
    lookup_df = frame(spark, "key string, name string", NAMES.items())
    assert_rows(
        null_safe_lookup_join(skewed_df, lookup_df, ["key"], "left"),
        [(*row, NAMES.get(row[1])) for row in SKEWED_ROWS],
    )


def test_lookup_join_avoids_skew_on_duplicate_rows_without_broadcast(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select((F.col("id") * 0).alias("key"))
    with (
        session_setting(spark, BROADCAST_BYTES, -1),
        session_setting(spark, ROWS_PER_TASK, 500),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = lookup_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
        rows_per_partition = [
            count
            for _, count in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_partition) == 8000
    assert max(rows_per_partition) <= 8000 / 3


def test_surrogate_ids_follow_code_point_order_with_nulls_last(spark, either_scale):
    keys = [
        (a, b)
        for a in ("", " 1", "10", "9", "Z", "a", "\uffff", "😀", None)
        for b in ("0", "00", None)
    ]
    df = frame(spark, "a string, b string", random.Random(1).sample(keys, len(keys)))
    numbered_keys = enumerate(sorted(keys, key=nulls_last), 5)
    assert_rows(
        with_surrogate_ids(df, ["a", "b"], "id", start=5),
        [(*key, surrogate_id) for surrogate_id, key in numbered_keys],
    )


def test_rank_counts_strictly_preceding_rows_within_group(spark, either_scale):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([None, *[0] * 10, *range(12)]))
        for _ in range(120)
    ]

    def compute_rank(group, value):
        return 1 + sum(
            g == group and v != value and nulls_last([v]) > nulls_last([value])
            for g, v in rows
        )

    ranked_df = with_rank(
        frame(spark, "g string, v int", rows), ["-v"], "rank", within=["g"]
    )
    assert_rows(ranked_df, [(*row, compute_rank(*row)) for row in rows])


def test_reports_sort_null_as_the_largest_value(spark):
    df = frame(spark, "v string", [("10",), (None,), ("9",)])
    assert collect_rows(sort_report(df, ["v"])) == [("10",), ("9",), (None,)]
    assert collect_rows(preview(df, 2, ["-v"])) == [(None,), ("9",)]


def test_clustered_files_are_sorted_and_overlap_only_at_boundaries(spark, tmp_path):
    key = F.when(F.col("id") % 2 == 0, "500").when(
        F.col("id") % 7 != 0, F.col("id").cast("string")
    )
    cluster_by(
        spark.range(0, 1000, 1, 8).select(key.alias("key")), ["key"], 6
    ).write.parquet(str(tmp_path / "t"))

    keys_per_file = [
        [nulls_last(row) for row in collect_rows(pq.read_table(path))]
        for path in sorted(tmp_path.glob("t/*.parquet"))
    ]
    all_keys = [key for keys in keys_per_file for key in keys]
    assert len(all_keys) == 1000
    assert all_keys == sorted(all_keys)
    assert sum(nulls_last(["500"]) in keys for keys in keys_per_file) >= 3


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(100, 164), 64)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (7, 7),
    ]
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 10) for node in [*range(11, 40), 50]
    ]
    assert_rows(find_component_roots(frame(spark, "a int, b int", edges)), expected)
