"""Shared helpers for running streaming queries and writing each micro-batch exactly once.

Stream state is stored in tables partitioned by day, and each batch reads only the partitions it
affects. This avoids an unbounded state store, and late data is never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit

from ledgermart.relational.joins import null_safe_join
from ledgermart.sinks.scratch import ScratchSlot, materialize, scratch_scope
from ledgermart.sinks.table import TableSpec, Table
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger settings. By default a stream processes all available data, however late, and stops.

    Set `interval` (e.g. "5 minutes") to keep it running. `files_per_batch` caps micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def reader_options(self) -> dict[str, str]:
        return (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_stream(inputs: Inputs, name: str, options: StreamOptions) -> DataFrame:
    """Read an input table as a stream using its declared schema."""
    return inputs.stream(name, options.reader_options)


class ValidatedTableStream:
    """An input table stream that fails on a file with a missing column, without consuming the file.

    Missing columns are read as null, so only files with an all-null column in the batch are
    reopened for validation. `transform` runs afterwards, since a filter could hide their rows.
    """

    def __init__(
        self,
        inputs: Inputs,
        table: str,
        options: StreamOptions,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._inputs = inputs
        self._table = table
        self._options = options
        self._prepare = transform
        self._rows = read_stream(inputs, table, options)
        self._is_stored = table not in inputs.supplied
        if self._is_stored:
            self._rows = self._rows.withColumn("_file", col("_metadata.file_path"))

    def run(self, handler: BatchHandler, warehouse: Warehouse, name: str) -> None:
        """Run the stream, validating and transforming each batch before calling `handler`."""

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            if self._is_stored:
                self._inputs.check_files(
                    self._table, _find_files_with_null_column(batch_df)
                )
            handler(self._prepare(batch_df.drop("_file")), batch_id)

        run_stream(self._rows, validate_and_process, warehouse, name, self._options)


class CachedLookup:
    """A lookup derived from a static table and cached until that table's files change."""

    def __init__(
        self, inputs: Inputs, table: str, build: Callable[[DataFrame], DataFrame]
    ):
        self._inputs = inputs
        self._table = table
        self._build = build
        self._slot = ScratchSlot(inputs.spark)
        self._files = self._rows = None
        inputs.check(table)

    def current(self) -> DataFrame:
        """Return the cached lookup, rebuilding it first if it is missing or stale."""
        source = self._inputs[self._table]
        files = set(source.inputFiles())
        if files != self._files:
            with self._slot.refilling():
                self._rows, self._files = materialize(self._build(source)), files
        return self._rows


def make_deduplicating_handler(
    handler: BatchHandler, warehouse: Warehouse, name: str, event_time: Column
) -> BatchHandler:
    """Wrap `handler` to deduplicate by `msg_id`, however far apart the duplicates arrive.

    Duplicates share an event time, so a batch is checked only against ids in its own date
    partitions. Each id is stored with its batch id, so a replayed batch yields the same rows.
    """
    schema = "msg_id bigint, event_time timestamp, batch bigint"
    seen_table = warehouse[
        TableSpec(f"{name}_seen", schema, key=("msg_id",), dated_by="event_time")
    ]

    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.withColumn("event_time", event_time)
        seen_df = seen_table.read(
            seen_table.days_of(events_df) if seen_table.folders() else []
        )
        seen_df = seen_df.filter(col("batch") < batch_id)
        new_df = materialize(events_df.distinct().join(seen_df, "msg_id", "left_anti"))
        handler(new_df.drop("event_time"), batch_id)
        append_batch(seen_table, new_df.withColumn("batch", lit(batch_id)), batch_id)

    return deduplicate_and_process


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    options: StreamOptions,
    mode: str = "append",
) -> None:
    """Call `handler` with each micro-batch and its id, resuming from the checkpoint for `name`.

    Each batch is materialized first, so the handler can reuse it and Spark knows its size. The
    last batch is replayed after a failure, so `handler` must be idempotent.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch_df, reader=spark), batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{warehouse.location.path}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    if not _has_batch(table, batch_id):
        table.append(batch_df, batch=batch_id)


def merge_batch(
    table: Table, partials: DataFrame, agg_exprs: Sequence[Column], batch_id: int
) -> None:
    """Idempotently merge a micro-batch's partial aggregates into the table by key.

    The table holds the state. Unlike a streaming aggregation, this needs no watermark to bound
    state size: a late row just updates its date partition.
    """
    if _has_batch(table, batch_id):
        return
    key = table.layout.key
    updates_df = partials.groupBy(*key).agg(*agg_exprs)
    if table.folders():
        incoming_df = materialize(updates_df)
        existing_df = table.read(table.days_of(incoming_df))
        matched_df = null_safe_join(
            existing_df, incoming_df.select(*key), key, "left_semi"
        )
        updates_df = incoming_df.unionByName(matched_df).groupBy(*key).agg(*agg_exprs)
    table.merge(updates_df, batch=batch_id)


def _find_files_with_null_column(df: DataFrame) -> list[str]:
    min_non_null_count = least(*map(count, df.columns)).alias("values")
    files = df.groupBy("_file").agg(min_non_null_count).filter(col("values") == 0)
    return [unquote(file) for file, _ in files.collect()]


def _has_batch(table: Table, batch_id: int) -> bool:
    return table.marks().get("batch", -1) >= batch_id
