"""The outbox table consumed by an external notifier. The library itself sends no messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgermart.sinks.layouts import ALERT_OUTBOX
from ledgermart.sinks.warehouse import Warehouse


def enqueue_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Insert messages not already in the outbox. `details` and `is_repeat` are optional."""
    missing = {"details", "is_repeat"}.difference(messages.columns)
    warehouse[ALERT_OUTBOX].insert_new(
        messages.withColumns({name: lit(None) for name in missing})
    )
