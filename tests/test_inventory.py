import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from stowkeep.inventory import jobs
from stowkeep.session import overriding
from stowkeep.sources.tables import Tables
from tests.build import (
    timestamp_at,
    line,
    read_part_lines,
    read_table,
    read_part_records,
    row,
    stored,
    workspace,
    write_tables,
    written,
)
from tests.compare import in_order, normalize_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def sketched_dir(request):
    """Sketches are exact on small inputs, so also check error bounds on the largest dataset."""
    return request.getfixturevalue(request.param)


def rows_by_namespace(data_dir: str) -> dict[str, list[dict]]:
    namespace_by_bucket = {
        ws["bucket"]: ws["namespace"] for ws in read_table(data_dir, "workspaces")
    }
    grouped = defaultdict(list)
    for obj in read_table(data_dir, "bucket_objects"):
        if obj["bucket"] in namespace_by_bucket:
            grouped[namespace_by_bucket[obj["bucket"]]].append(obj)
    return grouped


def test_workspace_listing_prunes_unrelated_files(spark, tmp_path, output):
    object_counts = {"a": 3, "a-b": 400, "b": 2, "empty": 0}
    paths = {
        name: [f'gs://{name}/{n}, "x" ' for n in range(count)]
        for name, count in object_counts.items()
    }
    data_dir = write_tables(
        tmp_path,
        workspaces=[workspace(name) for name in paths],
        bucket_objects=[
            stored(path) for bucket_paths in paths.values() for path in bucket_paths * 2
        ],
    )
    jobs.bucket_contents(spark, data_dir, output=output, workspaces=["lab/a"])
    assert read_part_lines(written(spark, output, "listings")) == paths["a"]

    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        jobs.bucket_contents(spark, data_dir, output=output)
    listings = {
        name: jobs.listing_of(spark, output, workspace=f"lab/{name}") for name in paths
    }
    for name, listing_df in listings.items():
        assert normalize_rows(listing_df) == in_order(zip(paths[name]))
    assert len(listings["a"].inputFiles()) == 1 < len(listings["a-b"].inputFiles())


def test_path_sizes_writes_size_column_before_path(spark, awkward_dir, output):
    sizes_df = jobs.path_sizes(
        spark, awkward_dir, output=output, lists=["size"], batch_size=20
    )
    csv_records = read_part_records(written(spark, output, "sizes"), ",", header=False)
    records = sizes_df.orderBy("line_no").collect()
    assert csv_records == [[str(record.size_bytes), record.path] for record in records]
    assert [record.batch_no for record in records] == [1] * 20 + [2] * 11


def test_removals_are_idempotent_and_visible_downstream(spark, tmp_path):
    removal_paths = ["gs://a/x", "gs://a/x", "gs://a/sub", None]
    data_dir = write_tables(
        tmp_path,
        bucket_objects=[
            stored("gs://a/x", 5),
            stored("gs://a/x", 5),
            stored("gs://a/sub/y", 7),
        ],
        path_lists=[
            row("path_lists", "l", n, "remove", path)
            for n, path in enumerate(removal_paths)
        ],
    )
    assert normalize_rows(jobs.removal_apply(spark, data_dir, output=data_dir)) == [
        ("a", 2, 1, 5, 1, 7)
    ]
    assert read_part_lines(written(spark, f"{data_dir}/unmatched", "paths")) == [
        "gs://a/sub"
    ]
    assert normalize_rows(jobs.removal_apply(spark, data_dir, output=data_dir)) == [
        ("a", 1, 0, 0, 1, 7)
    ]
    assert normalize_rows(Tables(spark, data_dir).bucket_objects.select("path")) == [
        ("gs://a/sub/y",)
    ]


def test_merging_moves_is_idempotent_and_matches_sequential_replay(
    spark, tmp_path, output
):
    rng = random.Random(6)
    paths = [f"gs://a/{i}" for i in range(40)]
    moves = [
        line(rng.choice("xy"), n, *rng.choices(paths, k=2), "OK", minute, source_size=n)
        for n, minute in enumerate(rng.choices([None, 1, 2, 3], k=60))
    ]
    expected = dict.fromkeys(paths[::2], 1)
    data_dir = write_tables(
        tmp_path, bucket_objects=list(map(stored, expected)), copy_log=moves
    )
    for move in sorted(
        moves,
        key=lambda m: (m["ended_at"] or timestamp_at(), m["log_name"], m["line_no"]),
    ):
        expected.pop(move["source"], None)
        expected[move["destination"]] = move["source_size"]
    for _ in range(2):
        inventory_df = jobs.move_apply_to_inventory(spark, data_dir, output=output)
        assert normalize_rows(inventory_df.select("path", "size_bytes")) == in_order(
            expected.items()
        )


def test_approx_size_quantiles_are_within_rank_tolerance(spark, sketched_dir):
    sizes = {
        namespace: sorted(size for _, size in objects if size is not None)
        for namespace, rows in rows_by_namespace(sketched_dir).items()
        if (objects := {(obj["path"], obj["size_bytes"]) for obj in rows})
    }
    quantiles = normalize_rows(jobs.approx_size_quantiles(spark, sketched_dir))
    assert [record[:2] for record in quantiles] == in_order(
        (namespace, percentile)
        for namespace in sizes
        for percentile in (10, 50, 90, 99)
    )
    for namespace, percentile, n_objects, size in quantiles:
        min_rank = bisect_left(sizes[namespace], size) + 1
        max_rank = bisect_right(sizes[namespace], size)
        tolerance = 0.005 * n_objects + 1
        assert n_objects == len(sizes[namespace]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile / 100 * n_objects <= max_rank + tolerance
        )


def test_approx_distinct_content_is_within_five_percent(spark, sketched_dir):
    groups = rows_by_namespace(sketched_dir)
    groups[None] = [obj for rows in groups.values() for obj in rows]
    estimates = normalize_rows(jobs.approx_distinct_content(spark, sketched_dir))
    assert len(estimates) == len(groups)
    for level, namespace, n_rows, approx_count in estimates:
        exact_count = len({obj["md5"] for obj in groups[namespace]} - {None})
        assert (level == "all") == (namespace is None) and n_rows == len(
            groups[namespace]
        )
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_common_file_names_includes_frequent_and_excludes_rare(
    spark, sketched_dir
):
    objects = read_table(sketched_dir, "bucket_objects")
    exact_counts = Counter(obj["path"].rpartition("/")[2] for obj in objects)
    approx_counts = dict(
        normalize_rows(jobs.approx_common_file_names(spark, sketched_dir))
    )
    assert {
        name for name, n_rows in exact_counts.items() if n_rows >= 0.002 * len(objects)
    } <= set(approx_counts)
    for name, n_rows in approx_counts.items():
        assert (
            exact_counts[name]
            >= 0.001 * len(objects)
            >= abs(n_rows - exact_counts[name])
        )
