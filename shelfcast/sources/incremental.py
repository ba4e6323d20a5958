"""Stored tables that are updated incrementally, without rewriting their history."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.dedup import keep_first, keep_last
from shelfcast.operators.joins import lookup_join, filter_to_batch_key_range
from shelfcast.sources.stored import Part, StoredTable
from shelfcast.workspace import list_dirs

BASE, CHANGES = "base", "changes"

# Each range of this many consecutive keys maps to one bucket. Bucket IDs wrap around, which bounds the
# number of folders even for sparse keys. The layout of existing tables depends on both values.
KEYS_PER_BUCKET_RANGE = 1 << 20
N_BUCKETS = 256


@dataclass(frozen=True)
class Snapshot:
    """The state of a keyed table after a write, stored in that write's commit metadata.

    Maps each bucket folder to the part containing its base and the parts containing later changes.
    """

    bases: Mapping[str, str] = field(default_factory=dict)
    changes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    mark: Any = None

    def changed(self, part: str, buckets: Iterable[str]) -> "Snapshot":
        """Return a snapshot with `part` appended to the changes of the given buckets."""
        updated_changes = {
            bucket: [*self.changes.get(bucket, ()), part] for bucket in buckets
        }
        return replace(self, changes={**self.changes, **updated_changes})

    def based(self, part: str, buckets: Iterable[str]) -> "Snapshot":
        """Return a snapshot with `part` as the new base of the given buckets."""
        return replace(self, bases={**self.bases, **dict.fromkeys(buckets, part)})

    def within(self, buckets: Collection[str]) -> "Snapshot":
        """Return a snapshot restricted to the given buckets."""
        bases, changes = (
            {key: parts[key] for key in parts if key in buckets}
            for parts in (self.bases, self.changes)
        )
        return replace(self, bases=bases, changes=changes)

    def buckets(self) -> set[str]:
        """Return all buckets that have a base or changes."""
        return {*self.bases, *self.changes}

    def due(self, min_changes: int) -> list[str]:
        """Return buckets with at least `min_changes` changes, in the order they reached that threshold."""
        due_at = {
            bucket: parts[min_changes - 1]
            for bucket, parts in self.changes.items()
            if len(parts) >= min_changes
        }
        return sorted(due_at, key=lambda bucket: (due_at[bucket], bucket))

    def base_folders(self) -> list[str]:
        """Return the base folder paths, relative to the table root."""
        return [f"{part}/{bucket}" for bucket, part in self.bases.items()]

    def change_folders(self) -> list[str]:
        """Return the change folder paths, relative to the table root."""
        return [
            f"{part}/{bucket}"
            for bucket, parts in self.changes.items()
            for part in parts
        ]


class UpsertTable:
    """A merge-on-read table with one row per key and version-based conflict resolution.

    Rows are bucketed by ranges of their integer key, and a batch reads only the buckets containing
    its keys. Each bucket is stored as a base plus the rows changed by later batches, so a merge never
    rewrites a base. After `compact_after` batches have changed a bucket, only that bucket is compacted
    into a new base, dropping rows that match the `retired` predicate.

    Scattered updates make all buckets due for compaction at once, so compaction is staggered: each
    merge compacts at most ``1 / compact_after`` of the buckets, rounded up, and no bucket accumulates
    ``2 * compact_after`` changes.

    A row is replaced only by a strictly higher version (lower if `highest_wins` is false), so merges
    are idempotent and batches may arrive in any order. A base row with a null version has the lowest
    precedence.
    """

    def __init__(
        self,
        table: StoredTable,
        key: str,
        version_columns: Sequence[str],
        highest_wins: bool,
        partition_by: Sequence[str] = (),
        compact_after: int = 50,
        retired: str = "false",
    ):
        self._table = table
        self._key = key
        self._version = version_columns
        self._highest_wins = highest_wins
        self._partition_by = partition_by
        self._compact_after = compact_after
        self._retired = retired
        self._bucket = F.expr(
            f"int(pmod(coalesce(`{key}`, 0) div {KEYS_PER_BUCKET_RANGE}, {N_BUCKETS}))"
        )

    def start_from(self, df: DataFrame) -> None:
        """Write the initial base from `df`, which must have one row per key. No-op if the table exists."""
        if not self._table.parts():
            self._write(df, BASE, Snapshot())

    def merge(self, batch: DataFrame, mark: Any = None) -> None:
        """Upsert a batch: insert new keys and replace stored rows whose versions it supersedes.

        `mark` is a checkpoint: any JSON value recording how much of the source the caller has merged,
        including this batch. It is committed atomically with the data.
        """
        parts = self._table.parts()
        if not parts:
            self._write(self._best(batch), BASE, Snapshot(mark=mark))
            return
        version_sql = f"struct({', '.join(self._version)})"
        existing = self._stored_versions(parts[-1], batch).filter(
            F.col(self._version[0]).isNotNull()
        )
        existing = existing.selectExpr(
            f"{self._key} AS _key", f"{version_sql} AS _version"
        )
        comparison_op = ">=" if self._highest_wins else "<="
        is_stale = F.expr(
            f"_key <=> {self._key} AND _version {comparison_op} {version_sql}"
        )
        before, _ = self._state(parts[-1])
        with_mark = before if mark is None else replace(before, mark=mark)
        after, _ = self._state(
            self._write(
                self._best(batch).join(existing, is_stale, "left_anti"),
                CHANGES,
                with_mark,
            )
        )
        if after.due(self._compact_after):
            self.compact(
                self._compact_after,
                math.ceil(len(after.buckets()) / self._compact_after),
            )

    def mark(self) -> Any:
        """Return the latest checkpoint passed to `merge`, or None if there is none."""
        parts = self._table.parts()
        return self._state(parts[-1])[0].mark if parts else None

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(*self._state(self._table.newest()))

    def rows_for(self, batch: DataFrame) -> DataFrame | None:
        """Return the current rows for the batch's keys, or None if the table has no commits."""
        parts = self._table.parts()
        return (
            self._best(self._stored_versions(parts[-1], batch)).filter(
                f"NOT ({self._retired})"
            )
            if parts
            else None
        )

    def compact(self, min_changes: int = 1, max_buckets: int | None = None) -> None:
        """Compact buckets changed by at least `min_changes` batches. Other buckets are not read or written.

        If `max_buckets` is set, the buckets that have been due longest are compacted and the rest stay due.
        """
        snapshot, schema = self._state(self._table.newest())
        if due_buckets := set(snapshot.due(min_changes)[:max_buckets]):
            remaining = snapshot.within(snapshot.buckets() - due_buckets)
            self._write(
                self._current(snapshot.within(due_buckets), schema), BASE, remaining
            )

    def first_base(self) -> DataFrame:
        """Return the rows of the initial base."""
        return self._table.read(self._table.parts()[:1]).drop("key_bucket")

    def merges(self) -> list[Part]:
        """Return all merge commits, oldest first."""
        return self._table.parts(CHANGES)

    def changed_by(self, merge_part: Part) -> tuple[DataFrame, DataFrame]:
        """Return the rows a merge replaced (pre-images) and the rows it wrote (post-images)."""
        upserted = self._table.read([merge_part]).drop("key_bucket")
        previous_part = max(part for part in self._table.parts() if part < merge_part)
        return self._best(self._stored_versions(previous_part, upserted)), upserted

    def _state(self, part: Part) -> tuple[Snapshot, StructType]:
        metadata = self._table.note(part)
        return Snapshot(**metadata["snapshot"]), StructType.fromJson(metadata)

    def _current(self, snapshot: Snapshot, schema: StructType) -> DataFrame:
        df = self._read(snapshot.base_folders(), schema)
        if snapshot.changes:
            changes = self._read(snapshot.change_folders(), schema)
            clean_bases = self._read(
                snapshot.within({*snapshot.bases} - {*snapshot.changes}).base_folders(),
                schema,
            )
            dirty_bases = self._read(
                snapshot.within(snapshot.changes).base_folders(), schema
            )
            unchanged_rows = lookup_join(
                dirty_bases, changes.select(self._key), [self._key], "left_anti"
            )
            df = clean_bases.unionByName(unchanged_rows).unionByName(
                self._best(changes)
            )
        return df.filter(f"NOT ({self._retired})")

    def _stored_versions(self, as_of: Part, batch: DataFrame) -> DataFrame:
        """Return all stored row versions for the batch's keys, reading only the matching buckets."""
        snapshot, schema = self._state(as_of)
        pruned = snapshot.within(
            {
                f"key_bucket={n}"
                for n in batch.select(F.collect_set(self._bucket)).first()[0]
            }
        )
        candidates = self._read(pruned.base_folders() + pruned.change_folders(), schema)
        return lookup_join(
            filter_to_batch_key_range(candidates, batch, self._key),
            batch.select(self._key),
            [self._key],
            "left_semi",
        )

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self._table.folder}/{folder}" for folder in folders]
        return self._table.read_folders(paths, schema).drop("key_bucket")

    def _write(self, df: DataFrame, label: str, snapshot: Snapshot) -> Part:
        bucketed = df.withColumn("key_bucket", self._bucket)
        partition_columns = ["key_bucket", *self._partition_by]

        def write_part(path: str) -> dict:
            bucketed.hint("rebalance", *partition_columns).write.partitionBy(
                *partition_columns
            ).parquet(path)
            bucket_paths = list_dirs(self._table.spark, f"{path}/key_bucket=*")
            part, *buckets = (
                folder.rpartition("/")[2] for folder in (path, *bucket_paths)
            )
            return {
                "snapshot": asdict(
                    (snapshot.based if label == BASE else snapshot.changed)(
                        part, buckets
                    )
                )
            }

        return self._table.add(write_part, bucketed.schema.jsonValue(), label)

    def _best(self, df: DataFrame) -> DataFrame:
        deduplicate = keep_last if self._highest_wins else keep_first
        return deduplicate(df, [self._key], self._version)


class RunningTotals:
    """Incremental per-group sums, with each labelled batch applied exactly once.

    All non-key columns are summed, including `n_rows`. Deltas may be negative, and a group is
    dropped when its `n_rows` reaches zero.
    """

    def __init__(self, table: StoredTable, keys: Sequence[str]):
        self._table = table
        self._keys = keys

    def labels(self) -> set[str]:
        """Return the labels of the batches applied so far."""
        return {part.label for part in self._table.parts()}

    def add(self, delta: DataFrame, label: str) -> None:
        """Add a batch's sums unless already applied. The totals and label are committed atomically."""
        applied_labels = self.labels()
        if label in applied_labels:
            return
        if applied_labels:
            delta = self.read().unionByName(delta)
        sums = [
            F.sum(name).alias(name) for name in delta.columns if name not in self._keys
        ]
        self._table.write(
            delta.groupBy(*self._keys).agg(*sums).filter("n_rows != 0"), label=label
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read_newest()
