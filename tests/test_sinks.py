from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stowkeep.session import side_by_side
from stowkeep.sinks import files, scratch, versions
from stowkeep.sinks.jobs import obsolete_versions
from stowkeep.sinks.sorted_text import fetch_lines, write_sorted
from stowkeep.sinks.stored_table import StoredTable
from stowkeep.sources.text_files import read_delimited
from tests.awkward import SPECIAL_CHAR_NAMES
from tests.build import make_df, read_part_lines, local_path
from tests.compare import in_order, normalize_rows


def test_interrupted_run_keeps_previous_version_current(spark, output):
    versions.publish_table(spark.range(1), output, "rows")
    first_version = versions.get_current_version(spark, output)
    with pytest.raises(KeyboardInterrupt), versions.new_version(
        spark, output
    ) as version_dir:
        files.write_table(spark.range(2), f"{version_dir}/rows")
        raise KeyboardInterrupt
    assert versions.get_current_version(spark, output) == first_version

    versions.publish_table(spark.range(3), output, "rows")
    assert (
        spark.read.parquet(
            f"{versions.get_current_version(spark, output)}/rows"
        ).count()
        == 3
    )


def test_failed_background_write_prevents_version_commit(spark, output):
    def fail():
        raise OSError("made-up failure")

    with pytest.raises(OSError), versions.new_version(spark, output), side_by_side(
        spark
    ) as submit:
        submit(fail)
    with pytest.raises(FileNotFoundError):
        versions.get_current_version(spark, output)


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    versions.publish_table(spark.range(1), str(tmp_path), "rows")
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_replayed_batch_is_read_once(spark, output):
    for batch_id in (0, 1, 1):
        versions.append_batch(spark.range(batch_id, batch_id + 1), output, batch_id)
    assert normalize_rows(versions.read_batches(spark, output, "id bigint")) == [
        (0,),
        (1,),
    ]


def test_stored_table_upserts_and_deletes_by_key(spark, output):
    schema = "key string, value int"
    table = StoredTable(
        spark, output, StructType.fromDDL(schema), ["key"], max_change_sets=3
    )
    assert table.read().isEmpty()
    expected = {"a": 1, "b": 2}
    table.seed(make_df(spark, expected.items(), schema))
    table.seed(make_df(spark, [("ignored", 0)], schema))
    initial_df = table.read()
    for changes in [
        {"a": 3, "c": 4},
        {"b": -1, "z": -1},
        {"b": 5, "c": -1},
        {},
        {"a": -1},
    ]:
        table.merge(
            make_df(spark, changes.items(), schema), delete_where=col("value") < 0
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert normalize_rows(StoredTable.open(spark, output).read()) == in_order(
            expected.items()
        )
    assert normalize_rows(initial_df) == [("a", 1), ("b", 2)]


def test_only_versions_without_dependents_are_obsolete(spark, tmp_path):
    kinds = [
        "snapshot",
        "changes",
        "snapshot",
        "stopped",
        "changes",
        "batch",
        "stopped",
    ]
    version_dirs = [
        tmp_path / f"v{version:09d}-0123abcd" for version in range(len(kinds))
    ]
    for version_dir, kind in zip(version_dirs, kinds):
        (version_dir / kind).mkdir(parents=True)
        if kind != "stopped":
            (version_dir / versions.COMPLETE_MARKER).touch()
    assert normalize_rows(obsolete_versions(spark, str(tmp_path))) == [
        (str(version_dirs[version]),) for version in (0, 1, 3)
    ]


def test_delimited_text_round_trips(spark, output):
    rows = list(
        enumerate([*SPECIAL_CHAR_NAMES, "", None, "two\r\nlines\n", "#x", '"', "\\"])
    )
    files.write_delimited(make_df(spark, rows, "id int, text string"), output)
    assert normalize_rows(read_delimited(spark, output, "id int, text string")) == rows


def test_path_lists_share_files_preserve_order_and_support_arbitrary_keys(
    spark, output
):
    keys = ["a/b", "a_b", "A_b", "", "é" * 300]
    paths_by_key = {
        key: [f"gs://{n}/{name}" for name in SPECIAL_CHAR_NAMES]
        for n, key in enumerate(keys)
    }
    rows = [(key, n, path) for key in keys for n, path in enumerate(paths_by_key[key])]
    lines_df = make_df(spark, reversed(rows), "key string, n int, path string")
    index_df = scratch.materialize(
        write_sorted(lines_df, output, key="key", order=["n"], line="path")
    )
    assert read_part_lines(output) == [
        path for key in sorted(keys) for path in paths_by_key[key]
    ]
    assert len(list(Path(output).iterdir())) == 1
    for key in [*keys, "unknown"]:
        assert [
            line for (line,) in fetch_lines(index_df, output, key).collect()
        ] == paths_by_key.get(key, [])


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert local_path(file).is_relative_to(
        local_path(scratch.get_checkpoint_dir(spark))
    )


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    retained_df = scratch.materialize(spark.range(1))
    with scratch.short_lived_scratch(spark):
        temp_files = scratch.materialize(spark.range(1)).inputFiles()
    assert not any(local_path(file).exists() for file in temp_files)
    assert retained_df.count() == 1


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_fake_session({scratch.CHECKPOINT_SETTING: "hdfs:/x/"})
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(make_fake_session({}))
