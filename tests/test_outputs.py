from pathlib import Path
from types import SimpleNamespace

import pytest

from matinee.schemas import SchemaError
from matinee.sources import scratch
from matinee.sources.outputs import MissingOutputError
from matinee.sources.tables import read_table, create_small_table
from tests.odd_tables import EDGE_CASE_TITLES


def _to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_rerun_replaces_current_version(spark, workspace):
    output = workspace.output("numbers")
    output.write(spark.range(3))
    output.write(output.read("id bigint").where("id > 0"))
    assert output.read("id bigint").count() == 2


def test_interrupted_write_keeps_previous_version_current(spark, workspace):
    output = workspace.output("numbers")
    with pytest.raises(KeyboardInterrupt), output.publish() as version:
        version.write(spark.range(9))
        raise KeyboardInterrupt
    assert output.latest() is None

    output.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.write(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert output.read("id bigint").count() == 3


def test_read_raises_on_truncated_data_file(spark, workspace):
    output = workspace.output("numbers")
    _to_local_path(output.write(spark.range(10)).inputFiles()[0]).write_bytes(b"")
    with pytest.raises(MissingOutputError):
        output.read("id bigint")


def test_schema_is_validated_on_read(spark, workspace, tmp_path):
    workspace.output("numbers").write(spark.range(1))
    with pytest.raises(SchemaError, match="id should be int but is bigint"):
        workspace.output("numbers").read("id int")
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "ratings.parquet"))
    with pytest.raises(SchemaError, match="movie_id should be bigint but is missing"):
        read_table(spark, str(tmp_path), "ratings")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_edge_case_titles_round_trip_through_text_formats(
    spark, workspace, file_format
):
    rows, schema = (
        list(enumerate([*EDGE_CASE_TITLES, "Two\nLines", 'ends with \\"', "#1"])),
        "id int, title string",
    )
    workspace.output("titles").write(
        create_small_table(spark, rows, schema), file_format
    )
    assert (
        sorted(workspace.output("titles").read(schema, file_format).collect()) == rows
    )


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    outer_file = scratch.materialize(spark.range(1)).inputFiles()[0]
    with scratch.temporary_scratch(spark):
        temp_file = scratch.materialize(spark.range(1)).inputFiles()[0]
        assert _to_local_path(temp_file).exists()
    assert _to_local_path(outer_file).exists()
    assert not _to_local_path(temp_file).exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        scratch.get_shared_root(
            make_session({scratch.CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_root(make_session({}))
