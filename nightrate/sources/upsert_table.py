"""Upserts on plain Parquet."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from nightrate.operators.ranking import latest_per_key
from nightrate.sources.storage import Folder
from nightrate.sources.tables import create_local_dataframe

MAX_CHANGE_SETS = 32
_MAX_RETAINED_LABELS = 10_000
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class _TableState:
    """The latest snapshot manifest and subsequent ``changes``. ``homes`` maps each partition to its snapshot folder."""

    homes: list[str | None]
    labels: list[str]
    changes: list[str]
    superseded: list[str]
    next_number: int


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table made of a base, hash-partitioned by key, and subsequent change sets.

    An upsert writes only the changed rows to a numbered folder that becomes visible once committed, so an interrupted
    write leaves the table unchanged. Periodic compaction rewrites the affected partitions as a snapshot. The partition
    count is taken from ``spark.sql.shuffle.partitions`` at the first write. Concurrent writers are not supported.

    A writer deletes the superseded folders it created one compaction later, so that in-flight reads can finish. Folders
    left by earlier runs are listed by ``superseded`` and can be deleted at any time.
    """

    folder: Folder
    key: Sequence[str]
    schema: StructType
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def applied(self) -> list[str]:
        """Return the labels of committed upserts, oldest first. At least the last 10,000 are retained."""
        return self._state().labels

    def superseded(self) -> list[str]:
        """Return the folders that the current table state no longer references."""
        return self._state().superseded

    def read(self) -> DataFrame:
        """Read the current rows. The base holds most of the data, so it is only filtered and never ranked."""
        state = self._state()
        return self._current(state, range(len(state.homes)))

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``df``, pruning base partitions that cannot contain them."""
        state = self._state()
        keys_df = df.select(*self.key).distinct()
        stored_df = self._scan(
            [*self._base_paths(state, self._touched(state, keys_df)), *state.changes]
        )
        matched_df = stored_df.join(keys_df, list(self.key), "left_semi")
        return latest_per_key(matched_df, self.key, ["_write_no"]).select(
            *self.schema.names
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        state = self._state()
        if not state.homes:
            num_partitions = int(
                self.folder.spark.conf.get("spark.sql.shuffle.partitions")
            )
            self._write_snapshot(
                df, state.next_number, [None] * num_partitions, [label]
            )
            return
        change_set_name = self._claim(state.next_number, label)
        changes_df = df.select(
            *self.schema.names, lit(state.next_number).alias("_write_no")
        )
        changes_df.write.parquet(self.folder.path_of(change_set_name), mode="overwrite")
        if len(state.changes) + 1 >= MAX_CHANGE_SETS:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into the affected base partitions."""
        state = self._state()
        if state.changes:
            current_df = self._current(
                state, self._touched(state, self._scan(state.changes))
            )
            self._write_snapshot(
                current_df,
                state.next_number,
                state.homes,
                state.labels[-_MAX_RETAINED_LABELS:],
            )
        for name in self._written.intersection(state.superseded):
            self.folder.remove(name)
            self._written.remove(name)

    def newer_versions(
        self, incoming_df: DataFrame, version_columns: Sequence[str]
    ) -> DataFrame:
        """Return the latest incoming row per key if it is newer than the stored row. Null versions sort as oldest.

        The ``stored`` struct column holds the row it would replace, or null for a new key.
        """
        value_columns = [name for name in self.schema.names if name not in self.key]
        stored_df = self.read_keys_of(incoming_df).select(
            *self.key, struct(*value_columns).alias("stored")
        )
        stored_version = struct(
            *[col("stored")[name].alias(name) for name in version_columns]
        )
        return (
            latest_per_key(incoming_df, self.key, version_columns)
            .join(stored_df, list(self.key), "left")
            .filter(struct(*version_columns) > stored_version)
        )

    def _state(self) -> _TableState:
        commits = self.folder.finished()
        latest_snapshot_index = max(
            (
                i
                for i, name in enumerate(commits)
                if name.partition("-")[2] == _SNAPSHOT
            ),
            default=None,
        )
        if latest_snapshot_index is None:
            return _TableState([], [], [], [], 0)
        manifest = self.folder.child(commits[latest_snapshot_index]).read_json(
            "manifest"
        )
        changes = commits[latest_snapshot_index + 1 :]
        labels = manifest["labels"] + [name.partition("-")[2] for name in changes]
        superseded = sorted(
            set(commits[:latest_snapshot_index]) - set(manifest["homes"])
        )
        return _TableState(
            manifest["homes"],
            labels,
            changes,
            superseded,
            int(commits[-1].partition("-")[0]) + 1,
        )

    def _claim(self, number: int, label: str) -> str:
        self._written.add(name := f"{number:08d}-{label}")
        return name

    def _write_snapshot(
        self, df: DataFrame, number: int, homes: list[str | None], labels: list[str]
    ) -> None:
        """Write complete partitions to a new snapshot. Those with no rows in ``df`` keep their previous location."""
        snapshot_name = self._claim(number, _SNAPSHOT)
        snapshot_folder = self.folder.child(snapshot_name)
        partitioned_df = df.select(
            *self.schema.names, self._partition(len(homes))
        ).repartitionById(len(homes), "partition")
        partitioned_df.write.parquet(
            snapshot_folder.path_of("rows"), mode="overwrite", partitionBy="partition"
        )
        written_partitions = set(snapshot_folder.child("rows").names())
        homes = [
            (
                snapshot_name
                if f"partition={i}" in written_partitions
                else previous_snapshot
            )
            for i, previous_snapshot in enumerate(homes)
        ]
        snapshot_folder.write_json("manifest", {"homes": homes, "labels": labels})
        self.folder.mark_finished(snapshot_name)

    def _partition(self, num_partitions: int) -> Column:
        typed_key = [col(name).cast(self.schema[name].dataType) for name in self.key]
        return (
            pmod(xxhash64(*typed_key), lit(num_partitions))
            .cast("int")
            .alias("partition")
        )

    def _touched(self, state: _TableState, df: DataFrame) -> list[int]:
        partition_rows = (
            df.select(self._partition(len(state.homes))).distinct().collect()
            if state.homes
            else []
        )
        return [row.partition for row in partition_rows]

    def _base_paths(
        self, state: _TableState, partition_ids: Iterable[int]
    ) -> list[str]:
        return [
            f"{state.homes[i]}/rows/partition={i}"
            for i in partition_ids
            if state.homes[i]
        ]

    def _current(self, state: _TableState, partition_ids: Iterable[int]) -> DataFrame:
        df = self._scan(self._base_paths(state, partition_ids))
        if state.changes:
            changes_df = self._scan(state.changes)
            unchanged_df = df.join(changes_df, list(self.key), "left_anti")
            df = unchanged_df.unionByName(
                latest_per_key(changes_df, self.key, ["_write_no"])
            )
        return df.select(*self.schema.names)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read the given relative paths. Base rows have a null ``_write_no``, so they sort as oldest."""
        schema = StructType(
            [*self.schema.fields, StructField("_write_no", IntegerType())]
        )
        if not names:
            return create_local_dataframe(self.folder.spark, [], schema)
        return self.folder.spark.read.schema(schema).parquet(
            *map(self.folder.path_of, names)
        )
