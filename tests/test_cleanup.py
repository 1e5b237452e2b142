import math
import random
from collections import defaultdict

import pytest

from stowkeep.cleanup import jobs
from stowkeep.cleanup.sql import NOMINATED_OBJECTS
from stowkeep.cleanup.submissions import with_candidate_ids
from stowkeep.inventory.jobs import path_sizes
from tests.awkward import SUBMISSION_ID_1, SUBMISSION_ID_2, SUBMISSION_ID_3
from tests.build import (
    entity,
    make_df,
    read_part_lines,
    read_part_records,
    stored,
    submission,
    workspace,
    write_files,
    write_tables,
    written,
)
from tests.compare import in_order, normalize_rows, sql_rows

FILE_NAMES = [
    "used.txt",
    "dead.txt",
    "dead.txt",
    "run1/out.vcf",
    "run1/out.bam",
    "n.ipynb",
    "stderr",
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        workspaces=[workspace("a"), workspace("b")],
        entities=[
            entity("a", "s1", {"file": "gs://a/used.txt", "other": "gs://b/dead.txt"})
        ],
        submissions=[submission("a", "run1")],
        bucket_objects=[
            stored("gs://b/dead.txt"),
            *(stored(f"gs://a/{name}") for name in FILE_NAMES),
        ],
    )


def test_submission_ids_of_any_format_match_anywhere_in_path(
    spark, tmp_path, either_join
):
    rng = random.Random(5)
    fragments = [
        *"ab-/.^]\\&[ é\U0001f9ec",
        "gs",
        SUBMISSION_ID_1,
        SUBMISSION_ID_1.upper(),
        SUBMISSION_ID_2,
        SUBMISSION_ID_3[8:],
        SUBMISSION_ID_3[:20],
    ]

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(2, max_fragments)))

    nonstandard_ids = {generate_text(3) for _ in range(60)}
    ids = {
        "a": nonstandard_ids,
        "b": {SUBMISSION_ID_1, SUBMISSION_ID_3},
        "c": {"://c/a"},
        f"d{SUBMISSION_ID_2}": {SUBMISSION_ID_2},
    }
    paths = {
        (bucket, f"gs://{bucket}/{generate_text(9)}")
        for bucket in ids
        for _ in range(600)
    }
    data_dir = write_tables(
        tmp_path,
        workspaces=[workspace(bucket) for bucket in ids],
        submissions=[submission(bucket, id_) for bucket in ids for id_ in ids[bucket]],
        bucket_objects=[stored(path) for _, path in paths],
    )
    flags_df = jobs.cleanup_annotate(spark, data_dir).select("path", "from_submission")
    expected = [
        (path, int(any(id_ in path for id_ in ids[bucket]))) for bucket, path in paths
    ]
    assert normalize_rows(flags_df) == in_order(expected)


@pytest.mark.parametrize("n_ids", [30, 3_000])
def test_candidates_include_word_like_ids_with_few_false_positives(spark, n_ids):
    ids = [f"{('align', 'sort-call', 'mark')[n % 3]}_{n}" for n in range(n_ids)]
    paths = [
        f"gs://a/submissions/{ids[n % n_ids]}/call-mark/shard-{n}/all.bam"
        for n in range(500)
    ]
    paths_df = make_df(
        spark, [("a", path) for path in paths], "bucket string, path string"
    )
    ids_df = make_df(
        spark, [("a", id_) for id_ in ids], "bucket string, submission_id string"
    )
    candidates = dict(
        with_candidate_ids(paths_df, ids_df).select("path", "candidates").collect()
    )
    matches = {path: {id_ for id_ in ids if id_ in path} for path in paths}
    assert all(matches[path] <= set(candidates[path]) for path in paths)
    assert (
        sum(len(candidates[path]) - len(matches[path]) for path in paths)
        < len(paths) / 2
    )


@pytest.mark.parametrize(
    "table",
    [
        "path\ngs://a/kept\n",
        'note\tpath\tname\tnamespace\r\n"two\nlines"\t"gs://a/kept"\ta\tlab\r\n',
        "namespace\tname\tpath\n\t\tgs://a/kept\nlab\tb\tgs://a/dead",
    ],
    ids=["only path", "reordered", "no workspace"],
)
def test_retains_referenced_files_for_any_attribute_table_layout(
    spark, data_dir, tmp_path, table
):
    write_files(
        tmp_path, {"table": table.encode(), "listing": b"gs://a/dead\ngs://a/kept\n"}
    )
    files = {
        "attributes_file": str(tmp_path / "table"),
        "listing_file": str(tmp_path / "listing"),
    }
    annotated_df = jobs.cleanup_annotate_files(spark, data_dir, **files)
    nominated_df = annotated_df.where("nominated_for_removal = 1")
    assert normalize_rows(nominated_df.select("path")) == [("gs://a/dead",)]


@pytest.mark.parametrize(
    "table", [b"", b"gs://a/kept\n", b"name\tPath\na\tgs://a/kept\n"]
)
def test_rejects_attribute_table_without_path_column(spark, data_dir, tmp_path, table):
    write_files(tmp_path, {"table": table, "listing": b"gs://a/kept\n"})
    files = {
        "attributes_file": str(tmp_path / "table"),
        "listing_file": str(tmp_path / "listing"),
    }
    with pytest.raises(ValueError, match="column named path"):
        jobs.cleanup_annotate_files(spark, data_dir, **files)


def test_cleans_only_workspaces_with_valid_attribute_table(
    spark, data_dir, tmp_path, output
):
    valid_tsv = b"path\ngs://a/used.txt\ngs://a/run1/out.vcf\ngs://a/run1/out.bam\n"
    tables_dir = tmp_path / "tables"
    write_files(
        tables_dir,
        {"lab/a.tsv": valid_tsv, "lab/b.tsv": b"file\n", "stray.tsv": valid_tsv},
    )
    removals_df = jobs.cleanup_from_tables(
        spark, data_dir, attributes_dir=str(tables_dir), output=output
    )
    assert normalize_rows(removals_df) == [("lab", "a", "gs://a/dead.txt", 1, 1, False)]
    assert read_part_lines(written(spark, output, "sizes")) == ["1,gs://a/dead.txt"]
    rejected_df = spark.read.parquet(written(spark, output, "refused")).select(
        "file", "reason"
    )
    assert normalize_rows(rejected_df) == [
        ("lab/b.tsv", "no_path_column"),
        ("stray.tsv", "misplaced"),
    ]


def test_written_removal_list_is_readable_by_size_and_review_jobs(
    spark, data_dir, output
):
    jobs.cleanup_annotate(spark, data_dir, output=output)
    list_file = written(spark, output, "removal_list")
    sizes_df = path_sizes(spark, data_dir, list_file=list_file)
    assert normalize_rows(sizes_df.select("line_no", "path", "size_bytes")) == [
        (line_no, path, 1)
        for line_no, path in enumerate(read_part_lines(list_file), start=1)
    ]
    (review,) = jobs.removal_list_review(spark, data_dir, list_file=list_file).collect()
    assert (review.n_lines, review.n_in_use) == (4, 1)


def test_compares_manual_removal_list_with_nominated_objects(spark, data_dir, tmp_path):
    write_files(
        tmp_path, {"list": b"gs://a/used.txt\r\ngs://a/dead.txt\r\n\r\ngs://a/gone\r\n"}
    )
    assert normalize_rows(
        jobs.removal_list_compare(spark, data_dir, list_file=f"{tmp_path}/list")
    ) == [
        ("lab", "a", "both", 1, 1),
        ("lab", "a", "hand", 1, 1),
        ("lab", "a", "rules", 2, 2),
        ("lab", "b", "rules", 1, 1),
    ]


def test_output_files_match_returned_rows(spark, awkward_dir, output):
    annotated_rows = normalize_rows(
        jobs.cleanup_annotate(spark, awkward_dir, output=output)
    )
    records = read_part_records(written(spark, output, "annotated"))
    expected = in_order(map(str, row) for row in annotated_rows)
    assert in_order(record.values() for record in records) == expected
    nominated_paths = {path for _, _, path, *flags in annotated_rows if flags[-1]}
    assert sorted(read_part_lines(written(spark, output, "removal_list"))) == sorted(
        nominated_paths
    )


def test_rerun_overwrites_removal_list(spark, data_dir, output):
    for options, expected in [
        ({}, ["a/dead.txt", "a/run1/out.bam", "a/run1/out.vcf", "b/dead.txt"]),
        (
            {"keep": ["..bam"], "workspaces": ["lab/a"]},
            ["a/dead.txt", "a/run1/out.vcf"],
        ),
        ({"keep": ["vcf"], "submissions_only": True}, ["a/run1/out.bam"]),
    ]:
        jobs.cleanup_annotate(spark, data_dir, output=output, **options)
        removal_paths = sorted(read_part_lines(written(spark, output, "removal_list")))
        assert removal_paths == [f"gs://{path}" for path in expected]


def test_annotate_files_reads_first_listing_line_verbatim(
    spark, data_dir, tmp_path, output
):
    attributes = tmp_path / "attributes.tsv"
    listing = tmp_path / "listing.tsv"
    attributes.write_text(
        "namespace\tname\ttable\tentity\tcolumn\tpath\nlab\ta\tsample\ts1\tfile\tgs://a/kept\n"
    )
    listing.write_text('gs://a/first, "odd" \ngs://a/kept\n')
    jobs.cleanup_annotate_files(
        spark,
        data_dir,
        attributes_file=str(attributes),
        listing_file=str(listing),
        output=output,
    )
    assert read_part_lines(written(spark, output, "removal_list")) == [
        'gs://a/first, "odd" '
    ]


def test_interrupted_run_publishes_nothing_and_rerun_publishes_all_outputs(
    spark, data_dir, output, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "annotated_rows", raise_interrupt)
        jobs.cleanup_submission_outputs(spark, data_dir, output=output)
    with pytest.raises(FileNotFoundError):
        written(spark, output, "removal_list")

    jobs.cleanup_submission_outputs(spark, data_dir, output=output)
    assert read_part_lines(written(spark, output, "removal_list")) == [
        "gs://a/run1/out.vcf"
    ]
    assert len(read_part_records(written(spark, output, "attributes"))) == 2
    assert len(read_part_lines(written(spark, output, "listing"))) == 7
    assert len(read_part_records(written(spark, output, "annotated"))) == 7


def test_guarded_list_writes_skipped_workspaces_with_reasons(
    spark, awkward_dir, output
):
    nominated_df = jobs.cleanup_guarded_list(spark, awkward_dir, output=output)
    assert normalize_rows(spark.read.parquet(written(spark, output, "held_back"))) == [
        ("lab", "b", "unknown_items_type"),
        ("lab", "b", "unreadable"),
        ("lab", "idle", "submission_running"),
        ("other lab", "a", "submission_running"),
    ]
    removal_paths = read_part_lines(written(spark, output, "removal_list"))
    assert in_order(zip(removal_paths)) == normalize_rows(nominated_df.select("path"))


def test_review_sample_has_expected_size_and_is_uniform(spark, any_dir):
    nominated = defaultdict(list)
    sampled_ranks = defaultdict(list)
    for namespace, name, *file in sql_rows(NOMINATED_OBJECTS, any_dir):
        nominated[namespace, name].append(file)
    for namespace, name, *file, n_nominated in normalize_rows(
        jobs.cleanup_review_sample(spark, any_dir)
    ):
        assert n_nominated == len(nominated[namespace, name])
        sampled_ranks[namespace, name].append(
            (nominated[namespace, name].index(file) + 0.5) / n_nominated
        )

    for key, files in nominated.items():
        assert (
            len(sampled_ranks[key])
            == len(set(sampled_ranks[key]))
            == min(20, len(files))
        )
    ranks = [
        rank
        for key in sampled_ranks
        if len(nominated[key]) > 20
        for rank in sampled_ranks[key]
    ]
    assert abs(sum(rank - 0.5 for rank in ranks)) <= 1.5 * math.sqrt(len(ranks))


def test_review_sample_is_deterministic_per_seed(spark, small_dir):
    sample, same_seed_sample, other_seed_sample = (
        normalize_rows(jobs.cleanup_review_sample(spark, small_dir, size=3, seed=seed))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
