import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stowkeep.cost import choices, jobs, pages
from stowkeep.cost.rates import LOCATIONS
from stowkeep.sinks.versions import get_current_version
from stowkeep.sources.schemas import WORKSPACE_KEY
from tests.build import (
    GIB,
    timestamp_at,
    make_df,
    bucket_location_row,
    row,
    stored,
    write_tables,
    written,
)
from tests.compare import normalize_rows

USAGE_SCHEMA = (
    "namespace string, name string, home string, usage_gib double, n_files bigint"
)
STORAGE_OPTION_KEY = ["location", "storage_class"]


@pytest.fixture
def hundred_gib(spark):
    return make_df(spark, [("lab", "a", "us", 100.0, 10_000)], USAGE_SCHEMA)


def test_daily_curve_matches_manual_calculation(hundred_gib):
    curves_df = pages.daily_curves(hundred_gib).where(
        "location = 'us' and storage_class = 'archive'"
    )
    costs = dict(normalize_rows(curves_df.select("day_no", "cost_with_fees")))
    assert costs[1] == costs[366] == pytest.approx(0.4 / 30 * 366 + 0.50 + 0.05 + 5.00)
    assert costs[540] == pytest.approx(12.75)


def test_break_even_days_match_manual_calculation(hundred_gib):
    """Regional standard storage equals the baseline cost on day 100, which counts as break-even."""
    days = [
        result.break_even_day for result in choices.break_even(hundred_gib).collect()
    ]
    assert days == [25, 49, 120, 100, 58, 61, 103]


def test_recommends_colder_storage_class_for_longer_retention(hundred_gib):
    recommendations_df = choices.recommendations(hundred_gib, [15, 90, 180, 360, 540])
    assert normalize_rows(
        recommendations_df.select(
            "days_archived", *STORAGE_OPTION_KEY, F.round("cumulative_cost", 2)
        )
    ) == [
        (15, "us", "standard", 1.40),
        (90, "us", "nearline", 4.15),
        (180, "us", "coldline", 6.35),
        (360, "us-central1", "coldline", 8.95),
        (540, "us-central1", "archive", 9.71),
    ]


@pytest.mark.parametrize("baseline", LOCATIONS)
def test_break_even_matches_brute_force_search(spark, baseline):
    rng = random.Random(7)
    sizes = [(0.0, 0), (0.0, 5), (1.0, 0)]
    sizes += [
        (10 ** rng.uniform(-6, 6), int(10 ** rng.uniform(0, 8))) for _ in range(60)
    ]
    sizes += [(100.0, 10_000 * rng.randrange(100)) for _ in range(30)]
    rows = [
        (location, str(n), location, *size)
        for n, size in enumerate(sizes)
        for location in LOCATIONS
    ]
    usage_df = make_df(spark, rows, USAGE_SCHEMA)

    curves_df = pages.daily_curves(usage_df)
    is_baseline = (col("location") == baseline) & (col("storage_class") == "standard")
    baseline_df = curves_df.where(is_baseline).select(
        *WORKSPACE_KEY, "day_no", col("cost_with_fees").alias("base")
    )
    breaks_even = col("cost_with_fees") <= col("base") * (1 + 1e-9)
    expected_df = (
        curves_df.where(~is_baseline)
        .join(baseline_df, [*WORKSPACE_KEY, "day_no"])
        .groupBy(*WORKSPACE_KEY, *STORAGE_OPTION_KEY)
        .agg(F.min(when(breaks_even, col("day_no"))))
    )
    assert normalize_rows(
        choices.break_even(usage_df, (baseline, "standard"))
    ) == normalize_rows(expected_df)


def test_full_estimate_writes_all_tables_for_one_workspace(spark, awkward_dir, output):
    jobs.cost_estimate(spark, awkward_dir, output=output, workspaces=["lab/a"])
    table_dirs = [
        path
        for path in Path(get_current_version(spark, output)).iterdir()
        if path.is_dir()
    ]
    assert {
        table_dir.name: spark.read.parquet(str(table_dir)).count()
        for table_dir in table_dirs
    } == {
        "information": 1,
        "recommendations": 12,
        "break_even": 7,
        "storage": 8,
        "network": 2,
        "operations": 2,
        "retrieval": 4,
        "fees": 8,
        "monthly_curve": 8 * 19,
        "daily_curves": 8 * 550,
        "quarantine": 0,
    }


@pytest.mark.parametrize(
    ("job", "options"),
    [(jobs.cost_estimate, {"short": True}), (jobs.cost_workspace_info, {})],
)
def test_quarantines_workspaces_that_cannot_be_priced(
    spark, awkward_dir, output, job, options
):
    job(spark, awkward_dir, output=output, **options)
    quarantine_df = spark.read.parquet(written(spark, output, "quarantine"))
    assert dict(normalize_rows(quarantine_df.select("bucket", "reason"))) == {
        "a2": "usage_failed",
        "abroad": "location_unknown",
        "b": "usage_failed",
        "c": "usage_failed",
        "unpolled": "usage_missing",
    }
    assert not Path(written(spark, output, "daily_curves")).exists()


def test_restore_estimate_includes_prorated_early_deletion_fee(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        agenda=[row("agenda", "a", "vault/cold")],
        bucket_location=[
            bucket_location_row("a"),
            bucket_location_row("vault", "US-CENTRAL1"),
        ],
        bucket_objects=[
            stored(
                "gs://vault/cold/a/young", 30 * GIB, updated_at=timestamp_at(days=39.5)
            ),
            stored("gs://vault/cold/a/old", 70 * GIB, updated_at=timestamp_at()),
        ],
    )
    fees_df = jobs.restore_cost_estimate(
        spark, data_dir, as_of=timestamp_at(days=100).isoformat()
    )
    # Only the newer file (60 full days old) is under Coldline's 90-day minimum storage duration.
    expected = [0.00001, 100 * 0.02, 100 * 0.01, 30 * 0.004]
    coldline_row = fees_df.where("storage_class = 'coldline'").first()
    assert coldline_row[3:] == pytest.approx((2, 100 * GIB, *expected, sum(expected)))
