"""Access to the tables and exports in the jobs' output folder."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from ledgermart.relational.keys import KeyCheckResult
from ledgermart.sinks.files import Location, VersionLog
from ledgermart.sinks.scratch import new_scratch_path
from ledgermart.sinks.table import TableSpec, Table

log = logging.getLogger(__name__)


class Warehouse:
    """The tables and exports under one root folder.

    If no folder is given, they go to scratch storage for the lifetime of the application, which is
    useful for dry runs. `blocked` names the tables whose last write via this instance was rejected.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.location = Location(
            spark, str(folder) if folder else new_scratch_path(spark)
        )
        self.blocked: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, output: "Output") -> "Warehouse":
        """Create a warehouse from a folder path, or return an existing instance unchanged."""
        return output if isinstance(output, cls) else cls(spark, output)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.location, spec)

    def create(self, *specs: TableSpec) -> None:
        """Create each table if it does not exist."""
        for spec in specs:
            self[spec].create()

    def conflicts(self, spec: TableSpec) -> Table:
        """Return the conflict report from a table's last key uniqueness check."""
        schema = "key string, one_row string, another_row string"
        return self[TableSpec(f"{spec.name}_conflicts", schema, key=("key",))]

    def publish(self, spec: TableSpec, key_check: KeyCheckResult) -> bool:
        """Overwrite a table if its key is unique; otherwise report conflicts and skip the write."""
        report = self.conflicts(spec)
        if not key_check.conflicts.isEmpty():
            report.replace(key_check.conflicts)
            self.blocked.add(spec.name)
            log.error(
                "%s was not published; see the table %s", spec.name, report.layout.name
            )
            return False
        self[spec].replace(key_check.rows)
        self.blocked.discard(spec.name)
        if report.folders():
            report.clear()
        return True

    def may_write(self, spec: TableSpec, after: Iterable[TableSpec]) -> bool:
        """Return whether all upstream tables in `after` are unblocked; if not, block this one."""
        blocked_upstream = [
            upstream.name for upstream in after if upstream.name in self.blocked
        ]
        if blocked_upstream:
            self.blocked.add(spec.name)
            log.error(
                "%s was not written, because %s is blocked",
                spec.name,
                blocked_upstream[0],
            )
            return False
        self.blocked.discard(spec.name)
        return True

    @contextmanager
    def new_edition(self, name: str) -> Iterator[str]:
        """Yield a new output path and commit it as the current version if the block succeeds."""
        version_log = VersionLog(self.location / name)
        version = version_log.current()
        folder = f"{name}/data/{uuid4().hex}"
        yield f"{self.location.path}/{folder}"
        version_log.commit(version, {"folder": folder})

    def current_edition(self, name: str) -> str:
        """Return the path of the latest committed version of an export or model."""
        version = VersionLog(self.location / name).current()
        if not version.number:
            raise FileNotFoundError(f"{name} has no edition in {self.location.path}")
        return f"{self.location.path}/{version.content['folder']}"


Output = str | Warehouse | None
