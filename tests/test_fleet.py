import json
import re
from pathlib import Path

from stowkeep.fleet import jobs
from stowkeep.session import overriding
from stowkeep.sinks.versions import get_current_version
from tests.build import read_part_records, workspace, write_tables, written
from tests.compare import normalize_rows


def test_report_is_dated_and_sorted_by_cost_desc_nulls_last(spark, medium_dir, output):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df = jobs.fleet_report(spark, medium_dir, output=output)
    (report_dir,) = Path(get_current_version(spark, output)).glob("*.tsv")
    assert re.fullmatch(r"\d{4}-\d\d-\d\d\.workspaces\.tsv", report_dir.name)
    costs = [
        float(record["cost_per_month"] or "-inf")
        for record in read_part_records(str(report_dir))
    ]
    assert costs == sorted(costs, reverse=True)
    assert len(costs) == report_df.count() and costs[-1] == float("-inf")


def test_explicit_namespaces_override_settings_file(spark, awkward_dir, tmp_path):
    settings = tmp_path / "settings.json"
    settings.write_text(json.dumps({"namespaces": ["other lab"], "tags": []}, indent=2))
    for overrides, expected in [({}, "other lab"), ({"namespaces": ["lab"]}, "lab")]:
        report_df = jobs.fleet_report(
            spark, awkward_dir, settings_file=str(settings), **overrides
        )
        assert normalize_rows(report_df.select("namespace").distinct()) == [(expected,)]


def test_writes_tag_columns_when_no_workspace_is_tagged(spark, tmp_path, output):
    jobs.fleet_report_tags(
        spark,
        write_tables(tmp_path, workspaces=[workspace("a")]),
        output=output,
        report_name="report",
        namespaces=["lab"],
        tags=["archive", "Archive", "archive"],
    )
    (record,) = read_part_records(written(spark, output, "report"))
    flags = dict(list(record.items())[-3:])
    assert flags == {"tag01_archive": "0", "tag02_Archive": "0", "no_tags": "1"}


def test_writes_failed_lookups(spark, awkward_dir, output):
    jobs.failed_lookups(spark, awkward_dir, output=output)
    failures_df = spark.read.parquet(written(spark, output, "failures"))
    assert normalize_rows(failures_df.select("lookup").distinct()) == [
        ("export",),
        ("location",),
        ("usage",),
    ]
