"""Find and rank candidate workspaces for archiving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from stowkeep.archive.audit import ARCHIVED_TAG
from stowkeep.cost.choices import recommendations
from stowkeep.fleet.tags import has_tag, is_accessible
from stowkeep.functions.times import DAY, age_micros
from stowkeep.operators.ordering import with_rank
from stowkeep.sources.schemas import WORKSPACE_KEY


def find_idle_workspaces(
    workspaces: DataFrame,
    listing: DataFrame,
    submissions: DataFrame,
    as_of: str,
    idle_days: int,
) -> DataFrame:
    """Return accessible, unarchived workspaces with no writes or submissions for `idle_days`."""
    last_writes = listing.groupBy("bucket").agg(F.max("updated_at").alias("written_at"))
    last_submissions = submissions.groupBy(*WORKSPACE_KEY).agg(
        F.max("submitted_at").alias("submitted_at")
    )
    last_active = greatest("written_at", "submitted_at").alias("last_active_at")
    return (
        workspaces.where(is_accessible() & ~has_tag(ARCHIVED_TAG))
        .join(last_writes, "bucket", "left")
        .join(last_submissions, WORKSPACE_KEY, "left")
        .select(*WORKSPACE_KEY, "bucket", last_active)
        .where(age_micros("last_active_at", as_of) >= idle_days * DAY)
    )


def rank_by_saving(
    idle_workspaces: DataFrame, holdings: DataFrame, horizon_days: int
) -> DataFrame:
    """Rank idle workspaces that have a cheaper storage option by savings, highest first."""
    savings = (
        idle_workspaces.join(recommendations(holdings, [horizon_days]), WORKSPACE_KEY)
        .withColumn("saving", -col("cost_difference"))
        .select(*idle_workspaces.columns, "location", "storage_class", "saving")
        .where(col("saving") > 0)
    )
    return with_rank(savings, "saving_rank", "saving")
