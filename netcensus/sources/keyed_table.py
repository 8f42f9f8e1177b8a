"""A Parquet table with one row per key that supports atomic upserts without a table format."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netcensus.functions.columns import create_small_dataframe, union_all
from netcensus.operators.joins import LookupTable, split_by_bloom_filter
from netcensus.sources.files import list_finished_folders, mark_finished, size

DELTAS_PER_SNAPSHOT = 16

_NUM_BUCKETS = 2**16
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "4096"}


class KeyedTable:
    """A merge-on-read table of versioned directories, each a full snapshot or a delta.

    A commit writes a new directory and marks it finished last, so an interrupted commit is
    invisible to readers and safe to retry. Concurrent writers are not supported.

    The cost of a batch is proportional to its size. Rows are sorted by key hash into small row
    groups, so a lookup skips the groups that do not contain its keys. Once there are
    `changes_per_snapshot` deltas, the most recent are compacted into one, and the snapshot is
    rewritten only when they reach half its size. Directories older than the last two snapshots
    can be expired.

    Larger lookups and full reads scan the snapshot, but shuffle little more of it than the
    requested or changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        changes_per_snapshot: int = DELTAS_PER_SNAPSHOT,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.changes_per_snapshot = changes_per_snapshot

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = list_finished_folders(self.spark, self.path)
        return _parse_version(commits[-1]) if commits else None

    def has(self, version: int) -> bool:
        """Return whether `version` or a later version has been committed."""
        current = self.version()
        return current is not None and current >= version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return self._combined(self._parts(self._folders(version)))

    def read_keys(self, lookup: LookupTable, version: int | None = None) -> DataFrame:
        """Read only the rows whose key is in `lookup`. Small key sets skip most other rows."""
        predicate = "true"
        if lookup.size < _NUM_BUCKETS // 8:
            buckets = lookup.table.select(self._slot()).distinct().collect()
            predicate = f"_slot IN ({', '.join(['-1', *[str(bucket) for (bucket,) in buckets]])})"
        keys = lookup.hinted.select(*self.key)
        dfs = self._parts(self._folders(version), predicate)
        if lookup.small:
            return self._newest([df.join(keys, self.key, "semi") for df in dfs])
        candidate_dfs = [
            split_by_bloom_filter(df, lookup.table, self._typed_key())[0] for df in dfs
        ]
        return self._newest(candidate_dfs).join(keys, self.key, "semi")

    def replace(self, df: DataFrame, version: int) -> None:
        """Commit `df` as a full snapshot. No-op if the table is already at or past `version`."""
        self._commit(df, version, [])

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have one row per key.

        No-op if the table is already at or past `version`, so replaying a batch is idempotent.
        """
        retained = self._folders()
        to_compact = []
        compaction_bytes = 0
        if len(retained) > self.changes_per_snapshot:
            for commit_bytes in [
                size(self.spark, f"{self.path}/{name}") for name in retained[::-1]
            ]:
                if to_compact and commit_bytes > 2 * compaction_bytes:
                    break
                to_compact.insert(0, retained.pop())
                compaction_bytes += commit_bytes
            df = self._combined([*self._parts(to_compact), df])
        self._commit(df, version, retained)

    def _commit(self, df: DataFrame, version: int, base_commits: list[str]) -> None:
        if not self.has(version):
            suffix = (
                f"after-{_parse_version(base_commits[-1])}"
                if base_commits
                else "snapshot"
            )
            commit_dir = f"{self.path}/{version:012d}-{uuid.uuid4().hex[:8]}-{suffix}"
            bucketed_df = df.withColumn("_slot", self._slot()).repartition("_slot")
            bucketed_df.sortWithinPartitions("_slot").write.options(
                **_SMALL_ROW_GROUP_OPTIONS
            ).parquet(commit_dir)
            mark_finished(self.spark, commit_dir)

    def _typed_key(self) -> list[Column]:
        fields = StructType.fromDDL(self.schema)
        return [F.col(name).cast(fields[name].dataType) for name in self.key]

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self._typed_key()), _NUM_BUCKETS).cast("int")

    def _folders(self, version: int | None = None) -> list[str]:
        """Return the snapshot and delta directories that make up `version`, oldest first."""
        commits = []
        for name in reversed(list_finished_folders(self.spark, self.path)):
            if version is None or _parse_version(name) <= version:
                commits.insert(0, name)
                if name.endswith("snapshot"):
                    break
                version = int(name.rpartition("-")[2])
        return commits

    def _parts(self, commits: list[str], predicate: str = "true") -> list[DataFrame]:
        reader = self.spark.read.schema(f"{self.schema}, _slot int")
        dfs = [
            reader.parquet(f"{self.path}/{name}").filter(predicate).drop("_slot")
            for name in commits
        ]
        return dfs or [create_small_dataframe(self.spark, [], self.schema)]

    def _combined(self, dfs: list[DataFrame]) -> DataFrame:
        """Merge the later DataFrames by key into the first, which may be much larger."""
        if len(dfs) == 1:
            return dfs[0]
        base_df = dfs[0]
        updates_df = self._newest(dfs[1:])
        updated_keys = union_all(df.select(*self.key) for df in dfs[1:])
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, updated_keys, self._typed_key()
        )
        return union_all(
            [
                unchanged_df,
                candidates_df.join(updated_keys.hint("merge"), self.key, "anti"),
                updates_df,
            ]
        )

    def _newest(self, dfs: list[DataFrame]) -> DataFrame:
        """Deduplicate by key, keeping the row from the last DataFrame that contains the key."""
        if len(dfs) == 1:
            return dfs[0]
        unioned_df = union_all(
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(dfs)
        )
        latest_row = F.max_by(F.struct(*dfs[0].columns), "_part").alias("_row")
        return unioned_df.groupBy(*self.key).agg(latest_row).select("_row.*")


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])
