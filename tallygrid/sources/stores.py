"""Parquet tables with idempotent writes, so retrying after a crash never loses or duplicates rows.

A table is a directory of numbered parts, one per micro-batch or load. Each write attempt uses its
own directory and becomes visible only once its commit marker exists, so nothing is overwritten and
readers never see partial writes. Writing an already committed part number is a no-op, and reading
with ``before=number`` gives a replayed batch exactly the state it saw on its first attempt.

A table supports one writer at a time. A writer deletes only superseded parts that it wrote itself.
"""

import json
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from tallygrid.filesystem import HadoopPath
from tallygrid.plans.concurrency import run_concurrently
from tallygrid.settings import OPEN_PARTS, partitions_for, shuffle_partitions

_COMMIT_MARKER = "_COMMITTED"
_RUN_START_MARKER = "_FIRST_PART"

# Parts larger than this do not benefit from compaction.
_LARGE_PART_BYTES = 2**30

# A Parquet page is the smallest unit that a filtered scan of a sorted file can read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


class _Parts:
    """Manages the numbered part directories under one path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._root = HadoopPath(spark, path)
        self._written: dict[int, str] = {}

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Return the committed directories keyed by part number, in ascending order."""
        markers = self._root.find(f"*[0-9]_*/{_COMMIT_MARKER}")
        folders = (marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers)
        parts = sorted(
            (int(folder.rsplit("/", 1)[1].split("_")[0]), folder) for folder in folders
        )
        return {
            number: folder
            for number, folder in parts
            if before is None or number < before
        }

    def is_committed(self, number: int) -> bool:
        return bool(self._root.find(f"{number:08d}_*/{_COMMIT_MARKER}"))

    def latest(self, before: int | None = None) -> str | None:
        return next(reversed(self.committed(before).values()), None)

    def next_number(self) -> int:
        return max(self.committed(), default=-1) + 1

    @contextmanager
    def attempt(self, number: int) -> Iterator[str]:
        """Yield a new directory path and commit it as part ``number`` if the block succeeds."""
        folder = f"{self._path}/{number:08d}_{uuid4().hex[:12]}"
        yield folder
        HadoopPath(self._spark, f"{folder}/{_COMMIT_MARKER}").write_text("")
        self._written[number] = folder

    def remove_own(self, keep: Collection[str]) -> None:
        """Delete the parts this instance wrote, except the committed directories in ``keep``."""
        retained_names = {folder.rsplit("/", 1)[1] for folder in keep}
        for number, folder in list(self._written.items()):
            if folder.rsplit("/", 1)[1] not in retained_names:
                del self._written[number]
                HadoopPath(self._spark, f"{folder}/{_COMMIT_MARKER}").remove()
                HadoopPath(self._spark, folder).remove()

    def remove_superseded(self) -> None:
        """Delete this instance's old parts, retaining the current and previous state for replay."""
        if len(self._written) > 2:
            self.remove_own(keep=list(self.committed().values())[-2:])


class _Table:
    """Base class for tables stored as Parquet parts with a shared schema.

    If ``sorted_by`` is set, each file is sorted by that column, so filters on it can skip most
    of the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sorted_by: str | None = None
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._sorted_by = sorted_by
        self._parts = _Parts(spark, path)

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed part numbers, ascending. Superseded parts may have been deleted."""
        return list(self._parts.committed(before))

    def next_number(self) -> int:
        return self._parts.next_number()

    def write(self, df: DataFrame, number: int) -> None:
        """Commit ``df`` as part ``number`` using the table schema; missing columns become null."""
        if not self._parts.is_committed(number):
            with self._parts.attempt(number) as folder:
                self._store(df.to(self._schema), folder)

    def _store(self, df: DataFrame, folder: str) -> None:
        if self._sorted_by is None:
            df.write.parquet(folder)
        else:
            df.sortWithinPartitions(self._sorted_by).write.options(
                **_SMALL_PAGE_OPTIONS
            ).parquet(folder)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._spark.range(1).select().to(self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*folders)


class SnapshotTable(_Table):
    """A table in which each part is a full snapshot that replaces the previous one."""

    def write(self, df: DataFrame, number: int) -> None:
        super().write(df, number)
        self._parts.remove_superseded()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one preceding part ``before``."""
        return self._scan(list(self._parts.committed(before).values())[-1:])


class LogTable(_Table):
    """An append-only table that retains every part without compaction."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to part ``before``."""
        return self._scan(self._folders(before))

    def read_from(self, first_part: int) -> DataFrame:
        """Read the rows of ``first_part`` and all later parts."""
        parts = self._parts.committed()
        return self._scan(
            [folder for number, folder in parts.items() if number >= first_part]
        )

    def _folders(self, before: int | None) -> list[str]:
        return list(self._parts.committed(before).values())


class AppendTable(LogTable):
    """A :class:`LogTable` that compacts older parts, so only the latest stays separately readable.

    Small parts are periodically compacted into a *run*, together with earlier runs of up to twice
    their size. Write amplification and the number of directories per read grow logarithmically.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sorted_by: str | None = None
    ) -> None:
        super().__init__(spark, path, schema, sorted_by)
        self._runs = _Parts(spark, f"{path}/compacted")

    def write(self, df: DataFrame, number: int) -> None:
        super().write(df, number)
        if number - self._runs.next_number() >= OPEN_PARTS.get(self._spark):
            self._compact(before=number)

    def _folders(self, before: int | None) -> list[str]:
        return list(self._cover(before).values())

    def _cover(self, before: int | None) -> dict[int, str]:
        """Return directories covering each part once, keyed by their first part, newest first."""
        runs = self._runs.committed(before)
        active_folders, first_part = {}, math.inf
        for last_part, folder in sorted(
            (self._parts.committed(before) | runs).items(), reverse=True
        ):
            if last_part < first_part:
                marker = (
                    HadoopPath(self._spark, f"{folder}/{_RUN_START_MARKER}")
                    if last_part in runs
                    else None
                )
                first_part = int(marker.read_text()) if marker else last_part
                active_folders[first_part] = folder
        return active_folders

    def _compact(self, before: int) -> None:
        active_folders = self._cover(before)
        first_uncompacted = self._runs.next_number()
        to_compact, n_bytes = {}, 0
        for first_part, folder in active_folders.items():
            size = HadoopPath(self._spark, folder).size()
            if size > (
                _LARGE_PART_BYTES if first_part >= first_uncompacted else 2 * n_bytes
            ):
                break
            to_compact[first_part] = folder
            n_bytes += size
        if len(to_compact) < 2:
            return
        df = self._condense(
            list(to_compact.values()), is_whole=to_compact == active_folders
        )
        df = df.repartitionByRange(self._sorted_by) if self._sorted_by else df
        with self._runs.attempt(before - 1) as folder:
            self._store(df, folder)
            HadoopPath(self._spark, f"{folder}/{_RUN_START_MARKER}").write_text(
                str(min(to_compact))
            )
        # Retain the previously active directories until the next compaction for in-flight readers.
        for parts in (self._parts, self._runs):
            parts.remove_own(keep=[*active_folders.values(), parts.latest()])

    def _condense(self, folders: Sequence[str], is_whole: bool) -> DataFrame:
        """Return the rows to store in a compacted run; ``is_whole`` marks a full compaction."""
        return self._scan(folders)


class MergeTable(AppendTable):
    """A merge-on-read table with one row per key; ``merge`` maps non-key columns to aggregates.

    Each part holds one row per changed key, so write cost scales with the change rather than the
    table size. Parts are merged on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Mapping[str, Column],
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, sorted_by)
        self.keys = [name for name in self._schema.names if name not in merge]
        self._merge = [column.alias(name) for name, column in merge.items()]

    def read(self, before: int | None = None) -> DataFrame:
        folders = self._folders(before)
        return self._merged(folders) if len(folders) > 1 else self._scan(folders)

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read without merging. A key can have multiple rows, which the caller must aggregate."""
        return super().read(before)

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        return df.groupBy(*self.keys).agg(*self._merge).select(*self._schema.names)

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Merge parts in tasks of bounded size. Keys are unique per part, so there is no skew."""
        spark, df = self._spark, self._scan(folders)
        default_partitions = shuffle_partitions(spark)
        # count() triggers a job, so skip it if even one row per byte fits the default partitions.
        n_bytes = sum(HadoopPath(spark, folder).size() for folder in folders)
        n_rows = (
            df.count() if partitions_for(spark, n_bytes) > default_partitions else 0
        )
        n_partitions = partitions_for(spark, n_rows)
        return self.combine(
            df.repartition(n_partitions, *self.keys)
            if n_partitions > default_partitions
            else df
        )

    def _condense(self, folders: Sequence[str], is_whole: bool) -> DataFrame:
        return self._merged(folders)


class UpsertTable(MergeTable):
    """A table that keeps the latest row per key and supports deletes."""

    _IS_LIVE = "version & 1 = 1"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        value_columns = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]
        merge = {name: max_by(name, "version") for name in [*value_columns, "version"]}
        super().__init__(spark, path, f"{schema}, version long", merge, sorted_by)

    def write(
        self, df: DataFrame, number: int, outdated: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``outdated``, then upsert ``df``."""
        # Tombstones get even versions and upserts odd ones, so upserts take precedence in a part.
        changes = df.withColumn("version", lit(2 * number + 1))
        if outdated is not None:
            tombstones = outdated.select(*self.keys, lit(2 * number).alias("version"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        super().write(changes, number)

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).filter(self._IS_LIVE).drop("version")

    def _condense(self, folders: Sequence[str], is_whole: bool) -> DataFrame:
        df = self._merged(folders)
        return df.filter(self._IS_LIVE) if is_whole else df


class Progress:
    """Persists a small set of job counters between batches."""

    def __init__(self, spark: SparkSession, path: str, **initial: Any) -> None:
        self._spark = spark
        self._parts = _Parts(spark, path)
        self._initial = initial

    def write(self, number: int, **values: Any) -> None:
        if not self._parts.is_committed(number):
            with self._parts.attempt(number) as folder:
                HadoopPath(self._spark, f"{folder}/values.json").write_text(
                    json.dumps(values)
                )
            self._parts.remove_superseded()

    def read(self, before: int | None = None) -> dict[str, Any]:
        """Return the latest values (prior to part ``before``, if given), or the initial values."""
        folder = self._parts.latest(before)
        if folder is None:
            return dict(self._initial)
        return json.loads(HadoopPath(self._spark, f"{folder}/values.json").read_text())


class VersionedOutput:
    """A versioned output directory for the tables of a batch job.

    Each run writes a new version, which atomically replaces the previous one once complete.
    Older versions are no longer read, but remain on disk until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._parts = _Parts(spark, path)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the directory of a new version, which becomes current if the block succeeds."""
        with self._parts.attempt(self._parts.next_number()) as folder:
            yield folder

    def write(self, **tables: DataFrame) -> None:
        """Publish Parquet tables under the given names."""
        with self.publish() as folder:
            writes = (
                partial(tables[name].write.parquet, f"{folder}/{name}")
                for name in tables
            )
            run_concurrently(self._spark, *writes)

    def edition(self) -> str | None:
        """Return the current version's directory, or ``None`` if nothing has been published."""
        return self._parts.latest()

    def path(self, name: str) -> str:
        """Return the path of the named table in the current version."""
        folder = self.edition()
        if folder is None:
            raise FileNotFoundError(f"nothing has been published to {self._path}")
        return f"{folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self.path(name))
