"""Versioned table storage with atomic commits, so readers never see a partial write.

    <lake>/<table>.parquet                         externally supplied files, or the initial state
    <lake>/<table>.versions/<version>              a full snapshot written by a job
    <lake>/<table>.versions/<version>.changes      a change set of rows to upsert by key
    <lake>/<table>.versions/<version>.changes-<n>  a change set compacted with the previous n
    <lake>/_commits/<version>                      an empty marker that makes a version visible
    <lake>/_claims/<number>/<version>              the single writer that claimed that commit

Nothing is overwritten or deleted, so a failed job leaves the previous state readable.
"""

import uuid
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pisolake.sources import folders
from pisolake.sources.files import read_files, repartition_small_scan, write_files
from pisolake.sources.layers import apply_changes, count_layers_to_compact
from pisolake.sources.scratch import checkpoint, scratch_path
from pisolake.sources.tables import Table

_CHANGES_SUFFIX = ".changes"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to one of the same tables first. Retry the job."""


class Lake:
    """A view of the tables under `path` as of when it was opened, plus its own commits.

    New versions are written to `output` and take precedence when reading. Pass `path` itself to
    update the lake in place. Without `output` they go to scratch space, making the job a dry run.
    """

    def __init__(self, spark: SparkSession, path: str, output: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._output = output.rstrip("/") if output else None
        self._commits = {
            root: self._list_commits(root) for root in (self.path, self._output) if root
        }
        self._sizes: dict[str, int] = {}

    @cached_property
    def output(self) -> str:
        return self._output or scratch_path(self.spark, "lake")

    def feed(self, table: Table) -> str:
        """Return the landing path for the table's externally supplied files."""
        return f"{self.path}/{table.name}.{table.file_format}"

    def locations(self, table: Table) -> list[str]:
        """Return the path of the table's latest snapshot, followed by its later change sets."""
        paths = (
            [self.feed(table)] if folders.exists(self.spark, self.feed(table)) else []
        )
        for root, commits in self._commits.items():
            for path in self._versions(root, table, commits):
                _, is_change_set, suffix = path.rpartition("/")[2].partition(
                    _CHANGES_SUFFIX
                )
                num_retained = (
                    len(paths) - int(suffix.removeprefix("-") or 0)
                    if is_change_set
                    else 0
                )
                paths = [*paths[:num_retained], path]
        return paths

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows using its declared schema."""
        locations = self.locations(table)
        if not locations:
            raise FileNotFoundError(
                f"The lake at {self.path} has no table {table.name}."
            )
        if table.append_only:
            return read_files(self.spark, table, locations)
        return self._apply(table, locations)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it hasn't been created yet."""
        if self.locations(table):
            return self.read(table)
        return self.spark.createDataFrame([], table.schema).limit(0)

    def read_spread(self, table: Table) -> DataFrame:
        """Read a table for parsing or cleaning, repartitioning a small scan to use all cores."""
        df = self.read(table)
        return (
            repartition_small_scan(df, table) if len(self.locations(table)) == 1 else df
        )

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one table and read back the committed rows."""
        self.commit(replace={table: df})
        return self.read(table)

    def commit(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        upsert: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Write several tables and commit them atomically.

        `replace` holds full snapshots. `upsert` holds at most one row per key, and only those rows
        are written, occasionally compacted with earlier changes; see `layers`.
        """
        known_commits = self._commits.setdefault(self.output, [])
        version_number = (
            int(known_commits[-1].partition("-")[0]) + 1 if known_commits else 1
        )
        # The random suffix keeps the files of a failed attempt out of a later commit.
        version = f"{version_number:010d}-{uuid.uuid4().hex[:12]}"
        for table, df in (replace or {}).items():
            self._write(table, df, version)
        for table, df in (upsert or {}).items():
            self._write_changes(table, df, version)
        while (
            self._settle_next_commit(version, [*(replace or {}), *(upsert or {})])
            != version
        ):
            continue
        known_commits.append(version)

    def _write(self, table: Table, df: DataFrame, version_dir: str) -> None:
        write_files(df, table, f"{self.output}/{table.name}.versions/{version_dir}")

    def _write_changes(self, table: Table, df: DataFrame, version: str) -> None:
        locations = self.locations(table)
        num_to_compact = (
            0
            if table.append_only
            else count_layers_to_compact(locations, partial(self._size, table))
        )
        if num_to_compact < len(locations):
            # Don't compact change sets from another lake root, which may still receive new ones.
            num_to_compact = min(
                num_to_compact,
                sum(path.startswith(f"{self.output}/") for path in locations[1:]),
            )
            version += (
                f"{_CHANGES_SUFFIX}-{num_to_compact}"
                if num_to_compact
                else _CHANGES_SUFFIX
            )
        if num_to_compact:
            df = self._apply(
                table, locations[-num_to_compact:], checkpoint(df.select(table.columns))
            )
        self._write(table, df, version)

    def _settle_next_commit(self, version: str, tables: list[Table]) -> str:
        """Try to claim the next commit, then publish the winning version in case its job crashed."""
        commits = self._list_commits(self.output)
        concurrent_commits = sorted(
            set(commits) - {version, *self._commits[self.output]}
        )
        for table in tables:
            if self._versions(self.output, table, concurrent_commits):
                raise ConcurrentWriteError(
                    f"{table.name} changed while this job was running."
                )
        winning_version = folders.claim(
            self.spark, f"{self.output}/_claims/{len(commits)}", version
        )
        folders.create_marker(self.spark, f"{self.output}/_commits/{winning_version}")
        return winning_version

    def _list_commits(self, root: str) -> list[str]:
        return folders.list_names(self.spark, f"{root}/_commits")

    def _versions(self, root: str, table: Table, commits: list[str]) -> list[str]:
        """Return the table's version paths for the given commits, oldest first."""
        if not commits:
            return []
        versions_dir = f"{root}/{table.name}.versions"
        committed = set(commits)
        names = folders.list_names(self.spark, versions_dir)
        return [
            f"{versions_dir}/{name}"
            for name in names
            if name.partition(_CHANGES_SUFFIX)[0] in committed
        ]

    def _apply(
        self, table: Table, locations: list[str], *new_changes: DataFrame
    ) -> DataFrame:
        layers = [read_files(self.spark, table, location) for location in locations]
        row_counts = [self._size(table, path) for path in locations[1:]]
        return apply_changes(
            table,
            [*layers, *new_changes],
            sum(row_counts) + sum(df.count() for df in new_changes),
        )

    def _size(self, table: Table, location: str) -> int:
        if location not in self._sizes:
            self._sizes[location] = read_files(self.spark, table, location).count()
        return self._sizes[location]
