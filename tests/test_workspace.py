from types import SimpleNamespace

import pytest

from viewlens.storage import files, workspace


def make_stub_session(**settings):
    """Return a stub SparkSession with only the given config settings."""
    context = SimpleNamespace(folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session(
        spark_master="yarn", spark_checkpoint_dir="hdfs:///shared/"
    )
    assert workspace.get_shared_folder(session) == "hdfs:///shared/viewlens"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session(spark_master=master))


def test_local_session_reuses_temporary_folder():
    session = make_stub_session(spark_master="local[2]")
    assert workspace.get_shared_folder(session) == workspace.get_shared_folder(session)


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(10))
    assert materialized_df.count() == 10
    folder = workspace.get_shared_folder(spark).split(":")[-1]
    assert all(folder in file for file in materialized_df.inputFiles())


def test_cleanup_removes_superseded_scratch_table_but_not_external_folder(
    spark, tmp_path
):
    original_df = workspace.materialize(spark.range(10))
    file = original_df.inputFiles()[0]
    assert (
        workspace.replace_scratch_table(
            original_df, original_df.filter("id < 3")
        ).count()
        == 3
    )
    assert not files.exists(spark, file)
    assert not files.remove_if_owned(spark, str(tmp_path))
    assert tmp_path.exists()


def test_materialize_with_cleanup_removes_only_intermediate_tables(spark):
    input_df = workspace.materialize(spark.range(10))
    intermediate_files = []

    def build():
        intermediate_df = workspace.materialize(input_df.filter("id < 5"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 1")

    assert (workspace.materialize_with_cleanup(build).count(), input_df.count()) == (
        3,
        10,
    )
    assert intermediate_files and not any(
        files.exists(spark, file) for file in intermediate_files
    )


def test_create_text_file_does_not_overwrite(spark, tmp_path):
    files.create_text_file(spark, tmp_path / "note", "đỏ")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, tmp_path / "note", "other")
    assert files.read_text(spark, tmp_path / "note") == "đỏ"
