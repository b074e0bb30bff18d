"""Marts shared by jobs in the same run."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame

from ledgermart.plans.marts import Marts, mart
from ledgermart.plans.published import with_stored_marts
from ledgermart.relational.joins import with_bloom_flag
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs
from ledgermart.sources.registry import get_registry_entries

_MONITORED_COLUMNS = (
    "source",
    "destination",
    "value",
    "in_tx_id",
    "out_tx_id",
    "parse_pending",
)


class SharedMarts(Marts):
    """Marts built by the first job that needs them and reused by the others.

    Failed builds are not cached, so the next job retries them.
    """

    def __init__(self, inputs: Inputs, as_of: datetime):
        super().__init__(
            inputs.spark, inputs, as_of, kept=("wallet_tokens", "latest_quotes")
        )
        self._inputs_lock = Lock()

    def supply(
        self,
        warehouse: Warehouse,
        tables: Iterable[TableSpec],
        unpublished: Mapping[str, DataFrame],
    ) -> None:
        """Use the given warehouse tables and unpublished DataFrames for subsequent reads."""
        with self._inputs_lock:
            self.inputs = with_stored_marts(self.inputs, warehouse, tables).supplying(
                **unpublished
            )

    @mart
    def watched_messages(self) -> DataFrame:
        """Messages needed for top tokens, reserves and monitoring, read in a single scan."""
        messages, _ = self.chain
        pools = get_registry_entries(self.registry, "lp").select("address")
        receivers = pools.union(self.inputs["jetton_master"].select("address"))
        flagged_messages = with_bloom_flag(messages, "source", pools, "sent")
        flagged_messages = with_bloom_flag(
            flagged_messages, "destination", receivers, "received"
        )
        relevant_messages = flagged_messages.filter("sent OR received OR parse_pending")
        return materialize(relevant_messages.select(*_MONITORED_COLUMNS))
