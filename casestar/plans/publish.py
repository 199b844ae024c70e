"""Publishing a star as a whole, and only if it passes its quality checks."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.plans.star_job import build_star
from casestar.plans.tables import StarStore
from casestar.sources.sinks import read_table_at, table_exists

RELEASE_SCHEMA = "release bigint, root string"


@dataclass(frozen=True)
class PublishedStar:
    """A star that analysts read through its latest release.

    Every release has its own folder under ``root``, and a small table lists the published
    ones.  A release is published by adding one row to that list, so readers see either all
    of the old tables or all of the new ones.
    """

    root: str

    @property
    def _releases(self) -> str:
        return f"{self.root.rstrip('/')}/releases"

    def current(self, spark: SparkSession) -> StarStore | None:
        """The tables of the latest release, or None before the first one."""
        if not table_exists(spark, self._releases, RELEASE_SCHEMA):
            return None
        latest = read_table_at(spark, self._releases, RELEASE_SCHEMA).agg(F.max(F.struct("release", "root")).alias("r")).first()
        return StarStore(latest.r.root) if latest.r else None

    def publish(self, spark: SparkSession, clean_with_source: DataFrame, checks: DataFrame) -> StarStore:
        """Build a star from clean rows apart from the published one and publish it if all ``checks`` pass.

        Every check's result is recorded in the new star's folder.  If one fails, a
        ``QualityCheckError`` is raised and the published star stays as it was.
        """
        store = build_star(spark, clean_with_source, checks, StarStore(f"{self.root.rstrip('/')}/star-{uuid.uuid4().hex[:12]}"))
        number = read_table_at(spark, self._releases, RELEASE_SCHEMA).count() if self.current(spark) else 0
        row = spark.createDataFrame([(number + 1, store.root)], RELEASE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._releases)
        return store
