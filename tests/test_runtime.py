from unittest.mock import Mock

import pytest
from spendloom.runtime import (
    CHECKPOINT_DIR,
    measure,
    run_concurrently,
    session_setting,
    get_shared_dir,
)
from tests.support.tables import frame


def create_mock_session(master, conf):
    return Mock(
        conf=conf,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    cluster_session = create_mock_session(
        "yarn", {CHECKPOINT_DIR: "hdfs:///checkpoints"}
    )
    assert get_shared_dir(cluster_session) == "hdfs:///checkpoints"


def test_shared_dir_defaults_to_temp_dir_in_local_mode():
    local_session = create_mock_session("local[4]", {})
    shared_dir = get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_session_setting_is_restored_after_error(spark):
    with pytest.raises(KeyError), session_setting(
        spark, "spark.sql.shuffle.partitions", 3
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_measured_size_grows_with_string_length(spark):
    short_size, long_size = (
        measure(frame(spark, "a string, b array<string>", [(text, [text])] * 2))
        for text in ("", "x" * 500)
    )
    assert (short_size.n_rows, long_size.n_bytes - short_size.n_bytes) == (2, 2000)


def test_concurrent_actions_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == [1, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
