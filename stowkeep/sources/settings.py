"""Report settings: which namespaces to include and which tags to show."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# Settings become literals and column names, so larger config tables are rejected.
MAX_ENTRIES = 100_000


@dataclass(frozen=True)
class FleetSettings:
    """The namespaces to report on, and the tags to show in column order."""

    namespaces: tuple[str, ...]
    tags: tuple[str, ...]

    @classmethod
    def of(cls, namespaces: Sequence[str] | None, tags: Sequence[str] | None) -> Self:
        """Create settings with deduplicated entries, keeping the first occurrence of each."""
        return cls(
            tuple(dict.fromkeys(namespaces or ())), tuple(dict.fromkeys(tags or ()))
        )

    @classmethod
    def from_table(cls, fleet_config: DataFrame) -> Self:
        rows = fleet_config.orderBy("ordinal").take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise ValueError(
                f"the report settings have more than {MAX_ENTRIES} entries"
            )
        return cls.of(
            [row.entry for row in rows if row.setting == "namespaces"],
            [row.entry for row in rows if row.setting == "tags"],
        )

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> Self:
        """Read a file of the form `{"namespaces": [...], "tags": [...]}`."""
        schema = "namespaces array<string>, tags array<string>"
        row = spark.read.json(path, schema, multiLine=True, mode="FAILFAST").first()
        if row is None:
            raise ValueError(f"{path} holds no settings")
        return cls.of(row.namespaces, row.tags)

    def overridden(
        self, namespaces: Sequence[str] = (), tags: Sequence[str] = ()
    ) -> Self:
        """Return a copy in which each non-empty argument replaces the corresponding setting."""
        overrides = self.of(namespaces, tags)
        return replace(
            self,
            namespaces=overrides.namespaces or self.namespaces,
            tags=overrides.tags or self.tags,
        )
