"""Tests that shuffle size stays small relative to total path size, even without broadcast joins."""

import random
import re
from itertools import product
from pathlib import Path
from uuid import UUID

import pytest
from pyspark.sql import DataFrameWriter

from stowkeep.cleanup import jobs as cleanup
from stowkeep.cleanup.sql import FLAG_SUMMARY
from stowkeep.copylog import jobs as copylog
from stowkeep.copylog.sql import FINAL_PATHS
from stowkeep.inventory import jobs as inventory
from stowkeep.model import jobs as model
from stowkeep.session import overriding
from stowkeep.streaming import jobs as streaming
from tests import build
from tests.compare import assert_matches_sql, get_query_plan

# Synthetic data: long, random folder names that compress only when a folder's paths are adjacent.
RUN = str(UUID(int=1))
FOLDERS = [random.Random(seed).randbytes(300).hex() for seed in range(100)]
PATHS = [f"gs://a/{RUN}/{folder}/{i}.vcf" for folder in FOLDERS for i in range(40)]
USED, GONE = PATHS[:400], PATHS[:40]
TEXT_BYTES = sum(map(len, PATHS))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables with a two-hop copy chain per file and 20 sets sharing a sample that lists USED."""
    sample_sets = [
        build.entity("a", str(n), {"s": build.link("s")}, "sample_set")
        for n in range(20)
    ]
    copy_log = [
        build.line(
            f"log{hop}", line_no, path + "~" * hop, path + "~" * (hop + 1), minute=hop
        )
        for hop in range(2)
        for line_no, path in enumerate(PATHS)
    ]
    return build.write_tables(
        tmp_path_factory.mktemp("long_paths"),
        workspaces=[build.workspace("a")],
        entities=[build.entity("a", "s", {"files": USED}), *sample_sets],
        submissions=[build.submission("a", RUN)],
        bucket_objects=[build.stored(path) for path in PATHS[len(GONE) :]],
        copy_log=copy_log,
        path_lists=[
            build.row("path_lists", "l", n, "remove", path)
            for n, path in enumerate(USED)
        ],
    )


@pytest.fixture
def run(spark, data_dir, at_scale):
    """Provide a job runner that returns the rows and the ratio of shuffle bytes to TEXT_BYTES."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def run_and_measure(job, **options) -> tuple[list, float]:
        existing_files = list_shuffle_files()
        with overriding(spark, {"spark.sql.shuffle.partitions": "64"}):
            rows = job(spark, data_dir, **options).collect()
        return (
            rows,
            sum(map(get_file_size, list_shuffle_files() - existing_files)) / TEXT_BYTES,
        )

    return run_and_measure


def test_cleanup_submission_outputs_limits_shuffle_size(run):
    rows, shuffle_ratio = run(cleanup.cleanup_submission_outputs)
    assert sorted(row.path for row in rows) == sorted(PATHS[len(USED) :])
    assert shuffle_ratio < 1


def test_missing_paths_traced_limits_shuffle_size(run):
    rows, shuffle_ratio = run(copylog.missing_paths_traced)
    assert {row.path: row.final_path for row in rows} == {
        path: f"{path}~~" for path in GONE
    }
    assert shuffle_ratio < 4


def test_cleanup_from_tables_limits_shuffle_size(run, tmp_path):
    build.write_files(tmp_path, {"lab/a.tsv": "\n".join(["path", *USED]).encode()})
    rows, shuffle_ratio = run(cleanup.cleanup_from_tables, attributes_dir=str(tmp_path))
    assert {row.path: row.n_objects for row in rows} == dict.fromkeys(
        PATHS[len(USED) :], 1
    )
    assert shuffle_ratio < 2


def test_cleanup_annotate_limits_shuffle_size(run):
    rows, shuffle_ratio = run(cleanup.cleanup_annotate)
    assert sum(row.nominated_for_removal for row in rows) == len(PATHS) - len(USED)
    assert shuffle_ratio < 1


def test_copy_chain_resolve_limits_shuffle_size(run):
    rows, shuffle_ratio = run(copylog.copy_chain_resolve)
    expected = dict.fromkeys(PATHS, 2) | {f"{path}~": 1 for path in PATHS}
    assert {row.original_path: row.n_hops for row in rows} == expected
    assert shuffle_ratio < 3


def test_copy_chain_resolve_shuffles_original_paths_only_by_range(
    spark, data_dir, at_scale, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_query_plan(df, "formatted"))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    resolved_df = copylog.copy_chain_resolve(spark, data_dir)
    plans.append(get_query_plan(resolved_df, "formatted"))
    assert {row.final_path for row in resolved_df.collect()} == {
        f"{path}~~" for path in PATHS
    }
    partitionings = re.findall(
        r"Exchange\nInput .*original_path.*\nArguments: (\w+)", "".join(plans)
    )
    assert set(partitionings) == {"rangepartitioning"}


def test_copy_chain_resolve_matches_sql_with_hot_keys(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    paths = [*["gs://a/busy"] * 20, *(f"gs://a/{i}" for i in range(40))]
    copy_log = [
        build.line(
            rng.choice("xy"), line_no, *rng.choices(paths, k=2), minute=rng.randrange(4)
        )
        for line_no in range(120)
    ]
    objects = [build.stored(path) for path in paths[::2]]
    data_dir = build.write_tables(
        tmp_path, copy_log=copy_log * 2, bucket_objects=objects
    )
    monkeypatch.setattr("stowkeep.operators.ranges.ROWS_PER_RANGE", 50)
    assert_matches_sql(
        copylog.copy_chain_resolve(spark, data_dir), FINAL_PATHS, data_dir
    )


def test_stream_cleanup_counts_limits_shuffle_size(run):
    (counts,), shuffle_ratio = run(streaming.stream_cleanup_counts)
    assert counts.n_nominated == len(PATHS) - len(USED)
    assert shuffle_ratio < 1


def test_large_listing_uses_more_tasks_than_shuffle_partitions(spark, tmp_path, output):
    objects = [{"path": f"gs://a/{i}", "bucket": "a"} for i in range(600_000)]
    workspaces = [build.workspace("a")]
    data_dir = build.write_tables(
        tmp_path, workspaces=workspaces, bucket_objects=objects
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": "1"}):
        inventory.bucket_contents(spark, data_dir, output=output)
    index_df = spark.read.parquet(build.written(spark, output, "index"))
    path_counts = [entry.n_paths for entry in index_df.collect()]
    assert sum(path_counts) == len(objects) and max(path_counts) <= len(objects) / 2


def test_cleanup_summary_limits_shuffle_size(run):
    rows, shuffle_ratio = run(cleanup.cleanup_summary)
    assert [row.n_files for row in rows] == [len(PATHS) - len(GONE)] * 5
    assert shuffle_ratio < 0.6


def test_paths_are_shuffled_once_when_ids_exceed_broadcast_threshold(
    spark, run, tmp_path
):
    # Synthetic data: random file names defeat shuffle compression regardless of row order.
    rng = random.Random(8)
    submission_ids = [str(UUID(bytes=rng.randbytes(16))) for _ in range(1_000)]
    paths = [
        f"gs://a/{submission_ids[n % 20]}/{rng.randbytes(300).hex()}"
        for n in range(len(PATHS))
    ]
    data_dir = build.write_tables(
        tmp_path,
        workspaces=[build.workspace("a")],
        submissions=[
            build.submission("a", submission_id)
            for submission_id in submission_ids[10:]
        ],
        bucket_objects=[build.stored(path) for path in paths],
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        rows, shuffle_ratio = run(
            lambda spark, _: cleanup.cleanup_summary(spark, data_dir)
        )
    assert {row.flag: row.n_true for row in rows}["from_submission"] == len(paths) / 2
    assert shuffle_ratio < 1.4


@pytest.mark.parametrize("rows_per_range", [20, 10_000])
def test_only_paths_containing_submission_ids_are_flagged(
    spark, tmp_path, monkeypatch, at_scale, rows_per_range
):
    other_id = str(UUID(int=2))
    unknown_id = str(UUID(int=3))
    parts = ["", "/", "é", "\U0010ffff", RUN, other_id, unknown_id, "run 7", "run 8"]
    names = ["".join(combination) for combination in product(parts, repeat=3)]
    paths = [
        f"gs://{bucket}/{name}" for bucket in "abc" for name in [*names, *[RUN] * 30]
    ]
    known_ids = [
        ("a", RUN),
        ("a", other_id),
        ("a", "run 7"),
        ("b", other_id),
        ("b", "3/"),
        ("c", "/c/é"),
    ]
    data_dir = build.write_tables(
        tmp_path,
        workspaces=[build.workspace(name) for name in "abc"],
        entities=[
            build.entity("a", "s", {"files": [*paths[::7], f"gs://a/{RUN}/gone"]})
        ],
        submissions=[build.submission(*pair) for pair in known_ids],
        bucket_objects=[build.stored(path) for path in paths],
    )
    monkeypatch.setattr("stowkeep.operators.ranges.ROWS_PER_RANGE", rows_per_range)
    assert_matches_sql(cleanup.cleanup_summary(spark, data_dir), FLAG_SUMMARY, data_dir)


def test_removal_apply_limits_shuffle_size(run):
    (report,), shuffle_ratio = run(inventory.removal_apply)
    assert (report.n_removed, report.n_after) == (
        len(USED) - len(GONE),
        len(PATHS) - len(USED),
    )
    assert shuffle_ratio < 1


def test_entity_set_footprint_limits_shuffle_size(run):
    rows, shuffle_ratio = run(model.entity_set_footprint)
    totals = [(row.n_paths, row.total_bytes) for row in rows]
    assert totals == [(len(USED), len(USED) - len(GONE))] * 20
    assert shuffle_ratio < 0.6


def test_move_apply_to_inventory_limits_shuffle_size(run):
    rows, shuffle_ratio = run(inventory.move_apply_to_inventory)
    assert sorted(row.path for row in rows) == sorted(f"{path}~~" for path in PATHS)
    assert shuffle_ratio < 1.5
