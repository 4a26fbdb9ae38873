"""A directory of Parquet tables shared between jobs, with overwrite, append and merge support."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkit.session import run_in_parallel, shuffle_partitions
from reelkit.sources import filesystem

DELETED = "_deleted"
COMPACT_AFTER = 16

_VERSION, _BUCKET = "_version", "key_bucket"
_COMMIT_MARKER = "_SUCCESS"
_WRITE_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_FULL, _CHANGES = "full", "changes"


@dataclass(frozen=True)
class Table:
    """A table definition: its directory in the warehouse and, if it supports merges, its primary key columns.

    Large merge targets are ``bucketed_by`` a subset of their keys. ``new_keys`` marks merges as insert-only, which
    makes reads cheaper. An ``appended`` table is append-only and is written in batches instead.
    """

    name: str
    keys: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()
    new_keys: bool = False
    appended: bool = False


class _Commit(NamedTuple):
    version: int
    is_full: bool
    folder: str
    finished_at: int


class Warehouse:
    """Reads and writes the tables under one root directory.

    ``replace`` writes a plain Parquet directory. ``merge`` uses merge-on-read, so its cost scales with the changed
    rows: it writes a versioned change set under ``_merges``, which ``read`` applies to the base table. Only committed
    writes are visible, so an interrupted merge leaves the table unchanged.

    From its first merge, a bucketed table is stored as one directory per bucket. Jobs can then read only the buckets
    affected by a batch, and compaction rewrites only those that changed. A long-running job also deletes its own
    commits once they have been superseded for a full compaction cycle; it never deletes those of other writers.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[_Commit, StructType] = {}
        self._listings: dict[_Commit, dict[int | None, str]] = {}
        self._own: set[_Commit] = set()

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count, set to the shuffle partition count on first use and then fixed by a marker file."""
        marker_prefix = f"{self.root}/_buckets-"
        if not filesystem.exists(self.spark, f"{marker_prefix}*"):
            filesystem.touch(
                self.spark, f"{marker_prefix}{shuffle_partitions(self.spark)}"
            )
        return int(
            min(
                filesystem.modification_times(self.spark, f"{marker_prefix}*")
            ).rpartition("-")[2]
        )

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def version(self, table: Table) -> int | None:
        """Return the number of merges since the table was last overwritten, or ``None`` if it has no commits."""
        return max((commit.version for commit in self._commits(table)), default=None)

    def finished_at(self, table: Table) -> int | None:
        """Return the table's latest commit time in epoch milliseconds, or ``None`` if it has no commits."""
        return max(
            (commit.finished_at for commit in self._commits(table)), default=None
        )

    def bucket(self, table: Table) -> Column:
        """Return an expression that computes a row's hash bucket."""
        return F.pmod(F.xxhash64(*table.bucketed_by), F.lit(self.n_buckets)).cast("int")

    def buckets_of(self, table: Table, df: DataFrame) -> set[int]:
        """Return the distinct buckets that the rows of ``df`` hash to."""
        return {
            bucket for (bucket,) in df.select(self.bucket(table)).distinct().collect()
        }

    def changed_buckets(self, table: Table, since: int | None) -> set[int]:
        """Return the buckets that may have changed at or after ``since`` (epoch milliseconds), or all if ``None``."""
        base, *merges = self._finished_commits(table)
        if since is None or base.finished_at >= since:
            return set(range(self.n_buckets))
        recent_commits = (
            commit
            for commit in merges
            if commit.version > 0 and commit.finished_at >= since
        )
        return {
            bucket for commit in recent_commits for bucket in self._parts(table, commit)
        }

    def read(
        self,
        table: Table,
        version: int | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table as of ``version`` (latest by default), optionally restricted to ``buckets``."""
        if table.appended:
            return self._read_batches(table)
        base, *merges = _commits_up_to(version, self._finished_commits(table))
        if base not in self._schemas:
            self._schemas[base] = self.spark.read.parquet(base.folder).schema
        schema = self._schemas[base]
        if not merges:
            df = self._scan(schema, [base.folder])
            return (
                df
                if buckets is None
                else df.filter(self.bucket(table).isin(list(buckets)))
            )

        def prune(partitions: Mapping[int | None, str]) -> list[str]:
            return [
                path
                for bucket, path in partitions.items()
                if buckets is None or bucket in buckets
            ]

        change_schema = StructType(list(schema)).add(DELETED, "boolean")
        change_sets = [
            self._scan(change_schema, paths).withColumn(_VERSION, F.lit(commit.version))
            for commit in _commits_since_snapshot(merges)
            if (paths := prune(self._parts(table, commit)))
        ]
        df = self._scan(
            schema,
            prune(
                self._compacted_parts(
                    table, merges if table.bucketed_by else [base, *merges]
                )
            ),
        )
        if table.new_keys or not change_sets:
            return reduce(
                DataFrame.union,
                (changes_df.select(df.columns) for changes_df in change_sets),
                df,
            )
        return _apply_change_sets(df, change_sets, list(table.keys))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        _write(df, self.path(table))
        self._schemas[self._commits(table)[0]] = df.schema

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_in_parallel(
            self.spark,
            (partial(self.replace, table, df) for table, df in dfs_by_table.items()),
        )

    def append(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Idempotently add a batch to an append-only table, skipping it if ``batch_id`` is already committed."""
        batch_dir = f"{self.path(table)}/batch={batch_id}"
        if not filesystem.exists(self.spark, f"{batch_dir}/{_COMMIT_MARKER}"):
            _write(df, batch_dir)

    def merge(self, table: Table, changes_df: DataFrame) -> None:
        """Upsert one row per key. Rows whose optional ``_deleted`` column is true delete the matching key."""
        if not table.keys:
            raise ValueError(f"{table.name} has no keys to merge on")
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        commits = self._commits(table)
        if not commits:
            initial_df = changes_df.filter(~F.col(DELETED)).drop(DELETED)
            self.replace(
                table, initial_df.limit(0) if table.bucketed_by else initial_df
            )
            if table.bucketed_by:
                self._commit(table, initial_df, 0, _FULL)
            return
        if table.bucketed_by and len(commits) == 1:
            self._commit(table, self.read(table), 0, _FULL)
        version = commits[-1].version + 1
        self._commit(table, changes_df, version, _CHANGES)
        uncompacted = _commits_since_snapshot(self._commits(table))
        if len(uncompacted) >= COMPACT_AFTER:
            changed_buckets = {
                bucket
                for commit in uncompacted
                for bucket in self._parts(table, commit)
            }
            self._commit(
                table, self.read(table, buckets=changed_buckets), version, _FULL
            )
            self._discard_superseded(
                table, [commit for commit in commits if commit not in uncompacted]
            )

    def _commit(self, table: Table, df: DataFrame, version: int, kind: str) -> None:
        commit_dir = f"{self.path(table)}/_merges/{version:08d}-{kind}"
        if table.bucketed_by:
            _write(
                df.withColumn(_BUCKET, self.bucket(table)).hint("rebalance", _BUCKET),
                commit_dir,
                _BUCKET,
            )
        else:
            _write(df, commit_dir)
        self._own.add(self._commits(table)[-1])

    def _discard_superseded(self, table: Table, commits: list[_Commit]) -> None:
        """Delete this writer's commits superseded by the last compaction in ``commits``, unless they emptied a bucket."""
        snapshot = self._compacted_parts(
            table, commits[1:] if table.bucketed_by else commits
        )
        for commit in self._own.intersection(commits):
            partitions = self._parts(table, commit)
            is_needed = (
                partitions.items() & snapshot.items()
                if commit.is_full
                else partitions.keys() - snapshot.keys()
            )
            if not is_needed:
                fs, path = filesystem.resolve_path(self.spark, commit.folder)
                fs.delete(path, True)
                self._own.remove(commit)
                self._listings.pop(commit, None)

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_batches(self, table: Table) -> DataFrame:
        markers = filesystem.modification_times(
            self.spark, f"{self.path(table)}/batch=*/{_COMMIT_MARKER}"
        )
        if not markers:
            raise FileNotFoundError(f"{self.path(table)} has no finished batch yet")
        return self.spark.read.parquet(
            *(marker.rpartition("/")[0] for marker in markers)
        )

    def _parts(self, table: Table, commit: _Commit) -> dict[int | None, str]:
        """Map each bucket in a commit to its directory. Unbucketed tables have a single entry keyed by ``None``."""
        if not table.bucketed_by:
            return {None: commit.folder}
        if commit not in self._listings:
            bucket_dirs = filesystem.modification_times(
                self.spark, f"{commit.folder}/{_BUCKET}=*"
            )
            self._listings[commit] = {
                int(path.rpartition("=")[2]): path for path in bucket_dirs
            }
        return self._listings[commit]

    def _compacted_parts(
        self, table: Table, commits: list[_Commit]
    ) -> dict[int | None, str]:
        """Map each bucket to its latest snapshot path. A compaction replaces all buckets changed since the last one."""
        partitions, changed_buckets = {}, set()
        for commit in commits:
            if commit.is_full:
                partitions = {
                    bucket: path
                    for bucket, path in partitions.items()
                    if bucket not in changed_buckets
                }
                partitions, changed_buckets = (
                    partitions | self._parts(table, commit),
                    set(),
                )
            else:
                changed_buckets.update(self._parts(table, commit))
        return partitions

    def _finished_commits(self, table: Table) -> list[_Commit]:
        commits = self._commits(table)
        if not commits:
            raise FileNotFoundError(
                f"{self.path(table)} is missing or half-written; run the stage that builds it"
            )
        return commits

    def _commits(self, table: Table) -> list[_Commit]:
        """List the table's completed commits, oldest first."""
        path = self.path(table)
        markers = filesystem.modification_times(self.spark, f"{path}/{_COMMIT_MARKER}")
        commits = [_Commit(0, True, path, ts) for ts in markers.values()]
        if commits and table.keys:
            for marker, ts in filesystem.modification_times(
                self.spark, f"{path}/_merges/*/{_COMMIT_MARKER}"
            ).items():
                dir_name = marker.split("/")[-2]
                version, kind = dir_name.split("-")
                commits.append(
                    _Commit(
                        int(version), kind == _FULL, f"{path}/_merges/{dir_name}", ts
                    )
                )
        return sorted(commits)


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    df.write.mode("overwrite").option(_WRITE_MARKER_OPTION, True).parquet(
        path, partitionBy=partition_by
    )


def _commits_up_to(version: int | None, commits: list[_Commit]) -> list[_Commit]:
    snapshot_versions = [commit.version for commit in commits if commit.is_full]
    if version is not None and version < min(snapshot_versions[-2:]):
        raise ValueError(
            f"Version {version} is older than the last two compactions, and may have been discarded"
        )
    return [
        commit for commit in commits if version is None or commit.version <= version
    ]


def _commits_since_snapshot(commits: Iterable[_Commit]) -> list[_Commit]:
    uncompacted = []
    for commit in commits:
        uncompacted = [] if commit.is_full else [*uncompacted, commit]
    return uncompacted


def _apply_change_sets(
    base_df: DataFrame, change_sets: list[DataFrame], keys: list[str]
) -> DataFrame:
    changes_df = reduce(DataFrame.unionByName, change_sets)
    if len(change_sets) > 1:
        latest_record = F.max_by(F.struct(*base_df.columns, DELETED), _VERSION)
        changes_df = (
            changes_df.groupBy(*keys).agg(latest_record.alias("row")).select("row.*")
        )
    unchanged_df = base_df.join(changes_df, keys, "left_anti").select(base_df.columns)
    return unchanged_df.unionByName(
        changes_df.filter(~F.col(DELETED)).select(base_df.columns)
    )
