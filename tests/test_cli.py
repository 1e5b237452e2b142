import re
from pathlib import Path

import pytest

from stowkeep import cli
from tests.build import read_part_lines, read_part_records, written


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and f"stowkeep {name}" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert set(cli.discover_jobs()) <= set(re.findall(r"`([a-z-]+)`", readme))


def test_passes_options_to_job(spark, awkward_dir, output, capsys):
    options = [
        "--workspaces",
        "lab/a",
        "--keep",
        "vcf",
        "--keep",
        ".bam",
        "--submissions-only",
    ]
    cli.main(["cleanup-annotate", awkward_dir, "--output", output, *options], spark)
    removal_paths = read_part_lines(written(spark, output, "removal_list"))
    assert (
        "gs://a/submissions/run.[1]/aaaa" in removal_paths
        and "gs://a/dead.txt" not in removal_paths
    )
    assert not any(path.endswith(("vcf", "bam")) for path in removal_paths)
    assert "nominated_for_removal" in capsys.readouterr().out


def test_invalid_argument_exits_with_error_message(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["cleanup-summary", awkward_dir, "--workspaces", "a"], spark)
    assert exc_info.value.code == 1 and "namespace/name" in capsys.readouterr().err


def test_save_option_writes_job_result(spark, awkward_dir, tmp_path, output):
    save_path = str(tmp_path / "largest")
    options = ["--count", "1", "--save", save_path, "--format", "tsv", "--show", "0"]
    cli.main(["largest-objects", awkward_dir, *options], spark)
    assert {record["size_rank"] for record in read_part_records(save_path)} == {"1"}

    cli.main(["bucket-contents", awkward_dir, "--output", output, "--show", "0"], spark)
    options = [
        "--workspace",
        "lab/idle",
        "--save",
        str(tmp_path / "one"),
        "--format",
        "paths",
    ]
    cli.main(["listing-of", output, *options], spark)
    assert read_part_lines(str(tmp_path / "one")) == ["gs://idle/big"]
