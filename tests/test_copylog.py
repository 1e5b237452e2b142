from stowkeep.copylog import jobs
from tests.build import entity, line, read_part_lines, stored, write_tables, written
from tests.compare import normalize_rows


def test_removal_lists_are_fetched_by_log_and_overwritten_on_rerun(
    spark, awkward_dir, output
):
    sources_df = jobs.copy_log_removal_list(spark, awkward_dir, output=output)
    for log in ("a-to-vault.cold.gsutil_copy_log.csv", "odd name/%41+é=1", "chain"):
        expected = normalize_rows(
            sources_df.where(sources_df.log_name == log).select("path")
        )
        assert (
            normalize_rows(jobs.fetch_removal_list(spark, output, log=log))
            == expected
            != []
        )

    jobs.copy_log_removal_list(spark, awkward_dir, output=output, logs=["tie-2"])
    assert jobs.fetch_removal_list(spark, output, log="chain").isEmpty()
    assert jobs.fetch_removal_list(spark, output, log="tie-2").count() == 1


def test_writes_summary_for_selected_log(spark, tmp_path, output):
    copy_log = [
        line("log", 1, "gs://a/x", "gs://v/x", "error", bytes_transferred=4),
        *[line("log", 2, "gs://a/x", "gs://v/x")] * 2,
        line("other", 1, "gs://a/y", "gs://v/y"),
    ]
    data_dir = write_tables(tmp_path, copy_log=copy_log)
    jobs.copy_log_summary(spark, data_dir, output=output, logs=["log"])
    assert normalize_rows(spark.read.parquet(written(spark, output, "summaries"))) == [
        ("log", 2, 1, 20, 10, 20 / 2**30, 10 / 2**30, False, False)
    ]


def test_safe_removals_exclude_last_copies_and_referenced_files(
    spark, tmp_path, output
):
    names = ["safe", "rewritten", "lost", "restored", "mentioned", "gone"]
    sources = [stored(f"gs://a/{name}", 10, name) for name in names if name != "gone"]
    copies = [stored(f"gs://v/{name}", 10, name) for name in names[3:] + ["safe"]]
    data_dir = write_tables(
        tmp_path,
        bucket_objects=[
            *sources,
            *copies,
            stored("gs://v/rewritten", 10, "earlier content"),
        ],
        entities=[entity("elsewhere", "s1", {"file": "gs://a/mentioned"})],
        copy_log=[
            *(
                line("out", n, f"gs://a/{name}", f"gs://v/{name}")
                for n, name in enumerate(names)
            ),
            line("back", 1, "gs://v/restored", "gs://a/restored", minute=9),
        ],
    )
    status_df = jobs.copy_log_safe_removals(spark, data_dir, output=output)
    assert dict(normalize_rows(status_df.select("path", "status"))) == {
        "gs://a/safe": "removable",
        "gs://a/rewritten": "no_intact_copy",
        "gs://a/lost": "no_intact_copy",
        "gs://a/restored": "copy_is_a_source",
        "gs://v/restored": "copy_is_a_source",
        "gs://a/mentioned": "still_mentioned",
    }
    assert read_part_lines(written(spark, output, "removal_list")) == ["gs://a/safe"]


def test_traces_missing_path_through_multiple_moves(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        entities=[
            entity(
                "a", "s1", {"files": ["gs://a/x", "gs://a/x", "gs://a/y", "gs://a/z"]}
            )
        ],
        bucket_objects=[stored("gs://w/x")],
        copy_log=[
            line("log", 1, "gs://a/x", "gs://v/x"),
            line("log", 2, "gs://v/x", "gs://w/x", minute=1),
            line("log", 3, "gs://a/y", "gs://v/y"),
        ],
    )
    assert normalize_rows(
        jobs.missing_paths_traced(spark, data_dir).drop("namespace", "name")
    ) == [
        ("gs://a/x", 2, "gs://w/x", "moved"),
        ("gs://a/y", 1, "gs://v/y", "lost_after_move"),
        ("gs://a/z", 1, None, "never_copied"),
    ]
