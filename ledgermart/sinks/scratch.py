"""Intermediate results stored in the cluster's shared checkpoint directory.

A result used by several steps is written once as Parquet. This truncates its lineage, survives
executor loss, allows column pruning for each reader, and gives the planner accurate size statistics.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgermart.sinks.files import Location, TemporaryFolder

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ledgermart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path scoped to the current `scratch_scope`, or else to the application."""
    return f"{_get_current_folder(spark).path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit.

    DataFrames that were materialized in the block cannot be read afterwards.
    """
    folder = TemporaryFolder(Location(spark, get_checkpoint_root(spark)))
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


class ScratchSlot:
    """Scratch storage for one result at a time, such as the state of an iterative algorithm.

    The slot belongs to the scope that created it, regardless of which scope writes to it.
    """

    def __init__(self, spark: SparkSession):
        self._parent = _get_current_folder(spark)
        self._filled: TemporaryFolder | None = None

    @contextmanager
    def refilling(self) -> Iterator[None]:
        """Store the data materialized in the block, then delete the slot's previous contents."""
        folder = TemporaryFolder(self._parent)
        with _use_scratch_folder(folder):
            yield
        if self._filled:
            self._filled.remove()
        self._filled = folder


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back, using the `reader` session if given."""
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and also return the aggregate `measure`, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_shuffle_partitions(
    rows: DataFrame, num_partitions: int
) -> DataFrame:
    """Materialize `rows` using a fixed number of shuffle partitions.

    Adaptive execution sizes partitions by compressed bytes, and a few megabytes of IDs can expand
    to gigabytes in a hash table. Unlike `repartition`, this preserves map-side aggregation.
    The settings are applied in a separate session, so other queries are not affected.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid4().hex}"
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows.createGlobalTempView(view_name)
    try:
        view_df = session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return materialize(view_df, reader=spark)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _use_scratch_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(Location(spark, root))
    return _application_folders[key]
