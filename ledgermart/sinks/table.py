"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and then commits a manifest of the folders that make up the table.
Partial writes never appear in a manifest. Nothing is overwritten or deleted, so readers get
snapshot isolation.
"""

import logging
from collections import Counter
from collections.abc import Container
from dataclasses import asdict, dataclass
from datetime import date, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from ledgermart.functions.times import to_utc, timestamp_lit, utc_date
from ledgermart.relational.frames import empty_frame, union_all
from ledgermart.relational.joins import null_safe_join
from ledgermart.sinks.files import Location, Version, VersionLog

log = logging.getLogger(__name__)

# A date partition with more folders than this is compacted into one.
MAX_FOLDERS_PER_DAY = 48

DateFilter = Container[date] | None


@dataclass(frozen=True)
class TableSpec:
    """The definition of an output table.

    `key` identifies a row, or the group of rows that `Table.merge` replaces together. `dated_by`
    names a non-null timestamp or epoch-seconds column whose UTC date partitions the table.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None


@dataclass(frozen=True)
class _Part:
    """A data folder. If `supersedes` is set, its rows override older rows with the same keys."""

    folder: str
    day: str | None
    supersedes: bool

    def is_within(self, days: DateFilter) -> bool:
        return days is None or self.day is None or date.fromisoformat(self.day) in days


class Table:
    """A versioned output table.

    Write methods accept `marks`: commit metadata, such as a cutoff or a batch ID, that is
    committed atomically with the rows so a restarted job knows exactly what has been written.
    """

    def __init__(self, parent: Location, spec: TableSpec):
        self.layout = spec
        self._spark = parent.spark
        self._location = parent / spec.name
        self._versions = VersionLog(self._location)
        self._schema = StructType.fromDDL(spec.schema)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.current().number > 0

    def marks(self) -> dict[str, Any]:
        """Return the latest value of each commit metadata key."""
        return self._versions.current().content.get("marks", {})

    def folders(self, days: DateFilter = None) -> list[str]:
        """List the Parquet folders of the current version."""
        return self._paths(_list_parts(self._versions.current(), days))

    def expired_folders(self, keep_versions: int, since_version: int = 1) -> list[str]:
        """List folders referenced from `since_version` on but not by the latest `keep_versions`.

        Intended for retention jobs. Folders of in-progress writes are never included.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        version_numbers = range(since_version, self._versions.current().number + 1)
        paths = [
            self._paths(_list_parts(self._versions.at(n))) for n in version_numbers
        ]
        return sorted(
            set().union(*paths[:-keep_versions]).difference(*paths[-keep_versions:])
        )

    def days_of(self, df: DataFrame) -> set[date] | None:
        """Return the distinct partition dates in `df`, or None if the table is unpartitioned."""
        if self.layout.dated_by is None:
            return None
        return {day for (day,) in df.select(self._day()).distinct().collect()}

    def read(self, days: DateFilter = None) -> DataFrame:
        """Read the current version, optionally pruned to `days`. A missing table reads as empty."""
        return self._read(_list_parts(self._versions.current(), days))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.clear()

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self._commit(self._versions.current(), [], {})

    def replace(self, df: DataFrame, days: DateFilter = None, **marks: Any) -> None:
        """Overwrite the table, or only the partitions in `days`, which must cover all of `df`."""
        version = self._versions.current()
        retained_parts = [
            part for part in _list_parts(version) if not part.is_within(days)
        ]
        new_parts = self._write(df, version)
        if not all(part.is_within(days) for part in new_parts):
            raise ValueError(
                f"rows for {self.layout.name} fall outside the days to replace"
            )
        self._commit(version, retained_parts + new_parts, marks)

    def append(self, df: DataFrame, **marks: Any) -> None:
        """Append rows to the table."""
        version = self._versions.current()
        self._commit(version, _list_parts(version) + self._write(df, version), marks)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key does not exist yet, checking only the partitions `df` touches."""
        version = self._versions.current()
        key_cols = self.layout.key
        if _list_parts(version):
            existing_df = self._read(_list_parts(version, self.days_of(df)))
            df = null_safe_join(
                df, existing_df.select(*key_cols), key_cols, "left_anti"
            )
        self._commit(version, _list_parts(version) + self._write(df, version), {})

    def add_build(self, df: DataFrame, build_time: datetime) -> None:
        """Append a build to a history table, unless one with that `build_time` already exists."""
        version = self._versions.current()
        existing_df = self._read(_list_parts(version, [to_utc(build_time).date()]))
        if existing_df.filter(
            col(self.layout.dated_by) == timestamp_lit(build_time)
        ).isEmpty():
            self._commit(version, _list_parts(version) + self._write(df, version), {})

    def merge(
        self, df: DataFrame, cleared: DataFrame | None = None, **marks: Any
    ) -> None:
        """Upsert `df`, removing all existing rows whose key appears in `df` or `cleared`.

        Only the changes are written (merge-on-read). In a partitioned table the key must determine
        the partition date, and `cleared` must also include the `dated_by` column.
        """
        changes = [df.withColumn("_cleared", lit(False))]
        if cleared is not None:
            tombstone_cols = {*self.layout.key, self.layout.dated_by} - {None}
            changes.append(
                cleared.select(*sorted(tombstone_cols), lit(True).alias("_cleared"))
            )
        version = self._versions.current()
        new_parts = self._write(union_all(changes), version, supersedes=True)
        self._commit(version, _list_parts(version) + new_parts, marks)

    def _day(self) -> Column:
        return utc_date(col(self.layout.dated_by).cast("timestamp"))

    def _paths(self, parts: list[_Part]) -> list[str]:
        return [f"{self._location.path}/{part.folder}" for part in parts]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        storage_schema = f"{self.layout.schema}, _version bigint, _cleared boolean"
        return self._spark.read.schema(storage_schema).parquet(*self._paths(parts))

    def _read(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return empty_frame(self._spark, self._schema)
        df = self._scan(parts).filter(~col("_cleared"))
        deltas = [part for part in parts if part.supersedes]
        if deltas:
            key_cols = self.layout.key
            latest_df = (
                self._scan(deltas)
                .groupBy(*key_cols)
                .agg(F.max("_version").alias("_changed"))
            )
            df = null_safe_join(df, latest_df, key_cols, "left").filter(
                col("_changed").isNull() | (col("_version") >= col("_changed"))
            )
        return df.select(*self._schema.names)

    def _write(
        self, df: DataFrame, after: Version, supersedes: bool = False
    ) -> list[_Part]:
        folder = f"data/{uuid4().hex}"
        target = self._location / folder
        output_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema),
            lit(after.number + 1).cast("bigint").alias("_version"),
            (col("_cleared") if supersedes else lit(False)).alias("_cleared"),
        )
        if self.layout.dated_by is None:
            observation = Observation()
            output_df.observe(observation, count("*").alias("rows")).write.parquet(
                target.path
            )
            folders = {None: folder} if observation.get["rows"] else {}
        else:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            rebalanced_df = output_df.withColumn("day", self._day()).hint(
                "rebalance", "day"
            )
            rebalanced_df.write.partitionBy("day").parquet(target.path)
            partition_dirs = target.names("day=*")
            folders = {
                name.removeprefix("day="): f"{folder}/{name}" for name in partition_dirs
            }
        existing_days = {part.day for part in _list_parts(after)}
        return [
            _Part(path, day, supersedes and day in existing_days)
            for day, path in folders.items()
        ]

    def _commit(
        self, after: Version, parts: list[_Part], marks: dict[str, Any]
    ) -> None:
        parts_per_day = Counter(part.day for part in parts)
        to_compact = [
            part for part in parts if parts_per_day[part.day] > MAX_FOLDERS_PER_DAY
        ]
        if to_compact:
            unchanged = [
                part for part in parts if parts_per_day[part.day] <= MAX_FOLDERS_PER_DAY
            ]
            parts = unchanged + self._write(self._read(to_compact), after)
        manifest = {
            "parts": [asdict(part) for part in parts],
            "marks": {**after.content.get("marks", {}), **marks},
        }
        if manifest != after.content:
            version = self._versions.commit(after, manifest)
            log.info("%s is at version %d", self.layout.name, version.number)


def _list_parts(version: Version, days: DateFilter = None) -> list[_Part]:
    parts = (_Part(**part) for part in version.content.get("parts", []))
    return [part for part in parts if part.is_within(days)]
