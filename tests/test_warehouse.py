import pytest

from spendloom import Warehouse
from spendloom.errors import ConcurrentWriteError, MissingInputError
from spendloom.runtime import get_shared_dir
from spendloom.sources.parquet import read_table
from tests.support.tables import assert_rows, frame


def test_overwrite_replaces_rows_and_can_read_from_target_table(spark, warehouse):
    warehouse.write_table("t", spark.range(3))
    warehouse.write_table("t", warehouse.read("t").filter("id > 0"))
    assert_rows(warehouse.read("t"), [(1,), (2,)])


def test_append_preserves_partitions_and_merges_schema(spark, warehouse):
    warehouse.write_table(
        "t", frame(spark, "anio int, a string", [(2024, "x")]), partition_by=["anio"]
    )
    stored_df = warehouse.write_table(
        "t", frame(spark, "b string, anio int", [("y", 2025)]), mode="append"
    )
    assert_rows(stored_df, [(2024, "x", None), (2025, None, "y")])


def test_interrupted_publish_leaves_all_tables_unchanged(spark, warehouse):
    with warehouse.publish("pair") as release:
        release.write("a", spark.range(1))
        release.write("b", spark.range(1))
    with pytest.raises(KeyboardInterrupt), warehouse.publish(
        "pair", update=True
    ) as release:
        release.write("a", spark.range(5))
        release.append("b", spark.range(5))
        raise KeyboardInterrupt

    assert [warehouse.read("pair", table).count() for table in "ab"] == [1, 1]


def test_compaction_preserves_rows_and_notes_and_supersedes_appended_dirs(
    spark, warehouse
):
    for version in range(1, 6):
        with warehouse.publish("t", update=True) as release:
            release.append("t", spark.range(version, version + 1))
            release.notes["last"] = version
        assert warehouse.require("t").number == version
    assert warehouse.superseded("t") == []

    warehouse.compact("t")

    assert_rows(warehouse.read("t"), [(version,) for version in range(1, 6)])
    assert warehouse.require("t").notes == {"last": 5}
    with warehouse.publish("t") as pending_release:
        pending_release.write("t", spark.range(1))
        assert warehouse.superseded("t") == release.paths("t")


def test_write_partitions_preserves_special_characters_in_values(spark, warehouse):
    values = ["plain", "a/b=c %20", "año"]
    with warehouse.publish("t") as release:
        partitions = {
            (value,): frame(spark, "kind string, n int", [(value, 1)])
            for value in values
        }
        assert_rows(
            release.write_partitions("t", ["kind"], partitions),
            [(value, 1) for value in values],
        )


def test_concurrent_write_rejects_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.publish("t") as stale_release:
        stale_release.write("t", spark.range(1))
        warehouse.write_table("t", spark.range(2))
    assert warehouse.read("t").count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_empty_table_preserves_columns(spark, warehouse, file_format):
    stored_df = warehouse.write_table(
        "t", frame(spark, "a string, b string", []), file_format=file_format
    )
    assert (stored_df.columns, stored_df.collect()) == (["a", "b"], [])


def test_missing_input_error_includes_input_name(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="'gold' has not been published"):
        warehouse.read("gold")
    with pytest.raises(MissingInputError, match="spend_raw.parquet"):
        read_table(spark, str(tmp_path), "spend_raw")


def test_default_warehouse_root_is_unique_and_under_shared_dir(spark):
    first_root = Warehouse(spark).root
    second_root = Warehouse(spark).root
    assert first_root != second_root
    assert first_root.startswith(get_shared_dir(spark))
