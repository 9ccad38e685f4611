from pathlib import Path
from unittest.mock import Mock

import pytest

from pitlens import storage
from pitlens.plans import detection
from tests.support.jobs import run


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = storage.materialize(spark.range(3))
    with storage.scratch_scope():
        scoped_file = Path(
            storage.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.is_relative_to(
            storage.get_checkpoint_root(spark).removeprefix("file:")
        )
    assert not scoped_file.parent.exists()
    assert unscoped_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_removes_intermediates(spark):
    intermediates = []

    def build_union():
        intermediates.append(storage.materialize(spark.range(3)))
        return intermediates[0].union(intermediates[0])

    assert storage.materialize_with_cleanup(build_union).count() == 6
    assert not Path(intermediates[0].inputFiles()[0].removeprefix("file://")).exists()


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert storage.get_checkpoint_root(mock_spark) == "hdfs:///shared"
    mock_spark.conf["spark.checkpoint.dir"] = "file:/mnt/scratch"
    with pytest.warns(UserWarning, match="every machine"):
        storage.get_checkpoint_root(mock_spark)


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = storage.SharedPath(spark, str(tmp_path))
    assert folder.publish_text("note", "first")
    assert not folder.publish_text("note", "second")
    assert (folder / "note").read_text() == "first"


def test_job_preserves_session_config_and_leaves_no_active_streams(spark, small_night):
    original_conf = spark.conf.getAll
    run(detection.bet_spread_stream, spark, small_night)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
