"""Parquet tables with atomic commits, for jobs that may be interrupted and retried.

A commit writes new files under `data/` and then a small manifest under `versions/` that lists the
new version's data folders. Until that manifest exists, readers see the previous version. Files are
immutable. A table supports one writer at a time.

A writer retains its last `spark.ridetally.keepVersions` versions for active readers, and deletes the
older manifests and folders that it wrote itself. It never deletes those of earlier runs.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetally.functions.calendar import month_start
from ridetally.sources import folders

MONTH_COLUMNS = ("year", "month")
KEEP_VERSIONS = "spark.ridetally.keepVersions"

_DEFAULT_KEEP_VERSIONS = 60
# Manifests are grouped into folders so that finding the latest does not require listing them all.
_COMMITS_PER_FOLDER = 1000


def month_columns(timestamp: Column) -> dict[str, Column]:
    """Return the year and month partition columns."""
    return dict(zip(MONTH_COLUMNS, (F.year(timestamp), F.month(timestamp))))


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus the commits made through this instance.

    With `dated_by`, a non-null SQL expression, each write is partitioned by year and month.
    `batch_id` is the micro-batch that committed this version, if any; a sink compares it with the
    current batch ID to detect a replay.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.dated_by = dated_by
        manifest = self._newest_note()
        self.version = manifest["version"]
        self.batch_id = manifest["batch_id"]
        self._folders = manifest["folders"]
        self._own = folders.OwnedPaths(spark)
        # The paths referenced by each of this writer's retained versions.
        self._kept: list[set[str]] = []

    def read(self) -> DataFrame:
        return self._read(self._folders)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._commit(self._write(df), batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._commit(self._folders + self._write(df), batch_id)

    def superseded_folders(self) -> list[str]:
        """List the folders used only by older versions or interrupted runs, which can be deleted manually."""
        all_roots = self._roots_of(folders.list_names(self.spark, f"{self.path}/data"))
        return sorted(all_roots - self._roots_of(self._folders))

    def _roots_of(self, data_folders: Iterable[str]) -> set[str]:
        return {
            f"{self.path}/data/{folder.partition('/')[0]}" for folder in data_folders
        }

    def _newest_note(self) -> dict:
        for group in reversed(folders.list_names(self.spark, f"{self.path}/versions")):
            if manifests := folders.list_names(
                self.spark, f"{self.path}/versions/{group}"
            ):
                return json.loads(
                    folders.read_metadata_file(
                        self.spark, f"{self.path}/versions/{group}/{manifests[-1]}"
                    )
                )
        return {"version": 0, "batch_id": None, "folders": []}

    def _read(self, data_folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in data_folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> list[str]:
        root = self._own.new_path(f"{self.path}/data", str(self.version + 1))
        name = root.rpartition("/")[2]
        df = df.select(*self.schema.names).to(self.schema)
        if not self.dated_by:
            df.write.parquet(root)
            return [name]
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced_df = df.withColumns(month_columns(F.expr(self.dated_by))).hint(
            "rebalance", *MONTH_COLUMNS
        )
        rebalanced_df.write.partitionBy(*MONTH_COLUMNS).parquet(root)
        return [
            f"{name}/{year}/{month}"
            for year in folders.list_names(self.spark, root)
            for month in folders.list_names(self.spark, f"{root}/{year}")
        ]

    def _commit(self, data_folders: list[str], batch_id: int | None) -> None:
        if self._newest_note()["version"] != self.version:
            raise FileExistsError(f"{self.path} has been changed by another writer")
        version = self.version + 1
        manifest_path = f"{self.path}/versions/{version // _COMMITS_PER_FOLDER:09d}/{version:012d}.json"
        manifest = {"version": version, "batch_id": batch_id, "folders": data_folders}
        self._own.write_note(manifest_path, json.dumps(manifest))
        self.version, self.batch_id, self._folders = version, batch_id, data_folders
        max_versions = max(
            1, int(self.spark.conf.get(KEEP_VERSIONS, str(_DEFAULT_KEEP_VERSIONS)))
        )
        self._kept = [*self._kept, {manifest_path, *self._roots_of(data_folders)}][
            -max_versions:
        ]
        self._own.remove(keeping=set().union(*self._kept))


class MonthlyTable(VersionedTable):
    """A table partitioned by month, where an update rewrites only the affected partitions."""

    def replace_months(self, df: DataFrame, months: Collection[date]) -> None:
        """Overwrite the partitions for `months` with `df`. Every row must fall within those months."""
        replaced_folders = self._folders_of(months)
        retained_folders = [
            folder for folder in self._folders if folder not in replaced_folders
        ]
        self._commit(retained_folders + self._write(df), None)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing rows, changes)`.

        `changes` is evaluated twice, so it should be materialized or cheap to compute.
        """
        affected_months_df = changes.select(
            month_start(F.expr(self.dated_by))
        ).distinct()
        months = [month for (month,) in affected_months_df.collect()]
        if months:
            self.replace_months(
                merge_fn(self._read(self._folders_of(months)), changes), months
            )

    def _folders_of(self, months: Collection[date]) -> set[str]:
        partitions = {(month.year, month.month) for month in months}
        return {
            folder
            for folder in self._folders
            if _parse_partition_month(folder) in partitions
        }


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row per key. A row that fails the SQL predicate `live` is a tombstone and
    deletes its key. A month partition with more than `max_changes` upserts is compacted; other partitions
    are untouched. `dated_by` may reference only key columns. Without it, the table is a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        live: str = "true",
        dated_by: str | None = None,
        max_changes: int = 24,
    ):
        super().__init__(spark, path, f"{schema}, written_in bigint", dated_by)
        self.keys = keys
        self.live = live
        self.max_changes = max_changes

    def read(self, since: date | None = None) -> DataFrame:
        """Read the live rows, from the month of `since` onward if given. Compacted partitions need no shuffle."""
        data_folders = [
            folder
            for folder in self._folders
            if not since or _parse_partition_month(folder) >= (since.year, since.month)
        ]
        compacted, uncompacted = _split_by_write_count(data_folders, 1)
        return (
            self._read(compacted)
            .filter(self.live)
            .unionByName(self._newest(uncompacted))
            .drop("written_in")
        )

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `changes`, which must contain at most one row per key."""
        new_folders = self._write(
            changes.withColumn("written_in", F.lit(self.version + 1))
        )
        retained, to_compact = _split_by_write_count(
            self._folders + new_folders, self.max_changes
        )
        self._commit(
            retained + (self._write(self._newest(to_compact)) if to_compact else []),
            batch_id,
        )

    def _newest(self, data_folders: list[str]) -> DataFrame:
        agg_exprs = (
            F.max_by(name, "written_in").alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        return (
            self._read(data_folders)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
            .filter(self.live)
        )


def _parse_partition_month(data_folder: str) -> tuple[int, ...]:
    """Parse `(year, month)` from a partition path. Return an empty tuple for an unpartitioned table."""
    return tuple(int(part.partition("=")[2]) for part in data_folder.split("/")[1:])


def _split_by_write_count(
    data_folders: list[str], limit: int
) -> tuple[list[str], list[str]]:
    """Split folders into those whose partition has at most `limit` writes, and the rest."""
    write_counts = Counter(map(_parse_partition_month, data_folders))
    within_limit = []
    over_limit = []
    for folder in data_folders:
        (
            within_limit
            if write_counts[_parse_partition_month(folder)] <= limit
            else over_limit
        ).append(folder)
    return within_limit, over_limit
