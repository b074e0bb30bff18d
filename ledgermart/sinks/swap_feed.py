"""File-based feed that passes published swaps to a running stream."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ledgermart.sinks.layouts import SWAP_SCHEMA
from ledgermart.sinks.scratch import materialize_measuring
from ledgermart.sinks.warehouse import Warehouse

_READ_OPTIONS = {
    "format": "parquet",
    "schema": SWAP_SCHEMA,
    "recursiveFileLookup": True,
}


class SwapFeed:
    """Append-only feed of a warehouse's swaps, with one folder per batch. Created by `open`."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._location = warehouse.location / "swap_feed"

    def open(self) -> None:
        """Enable the feed, so that jobs that publish swaps also append them here from now on."""
        self._location.create_file("_opened", "")

    def deliver(self, swaps_df: DataFrame) -> None:
        """Append the swaps not already in the feed. No-op if the feed has not been opened."""
        if self._location.exists():
            new_swaps_df = swaps_df.join(self.read(), "msg_id", "left_anti")
            new_swaps_df, row_count = materialize_measuring(new_swaps_df, count("*"))
            if row_count:
                new_swaps_df.write.parquet((self._location / uuid4().hex).path)

    def read(self) -> DataFrame:
        """Read all swaps in the feed as a batch DataFrame."""
        return self._spark.read.load(self._location.path, **_READ_OPTIONS)

    def stream(self, options: Mapping[str, str]) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        return self._spark.readStream.load(
            self._location.path, **_READ_OPTIONS, **options
        )
