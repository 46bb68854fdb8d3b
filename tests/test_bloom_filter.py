import pytest

from spendloom.operators.joins import bloom_split, prefilter_by_keys
from spendloom.runtime import BROADCAST_BYTES, measure, session_setting
from tests.support.tables import physical_plan


def ids(df):
    return sorted(row.id for row in df.collect())


def test_prunes_most_unmatched_rows_without_shuffle_when_keys_exceed_broadcast_limit(
    spark,
):
    df = spark.range(20_000).selectExpr("id", "0 AS _block", "0 AS _words")
    keys = measure(spark.range(0, 20_000, 10))
    with session_setting(spark, BROADCAST_BYTES, 16_000):
        assert not keys.fits_broadcast
        candidates_df, unmatched_df = bloom_split(df, keys, ["id"])
        prefiltered_ids = ids(prefilter_by_keys(df, keys, ["id"]))

    assert set(prefiltered_ids) >= set(range(0, 20_000, 10))
    assert len(prefiltered_ids) < 2_200
    assert ids(candidates_df.union(unmatched_df)) == [*range(20_000)]
    assert "hashpartitioning" not in physical_plan(candidates_df)


@pytest.mark.parametrize(
    ("limit", "key_type"), [(-1, "long"), (200, "long"), (16_000, "int")]
)
def test_all_rows_are_candidates_when_filter_would_saturate_or_key_types_differ(
    spark, limit, key_type
):
    keys = measure(spark.range(2_000).selectExpr(f"CAST(id AS {key_type})"))
    with session_setting(spark, BROADCAST_BYTES, limit):
        candidates_df, unmatched_df = bloom_split(spark.range(5_000), keys, ["id"])
    assert (candidates_df.count(), unmatched_df.count()) == (5_000, 0)
