"""Track which ingested responses a job has processed, to avoid parsing them again."""

from pyspark.sql import DataFrame

from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Warehouse


class ResponseCheckpoint:
    """Checkpoint of the response IDs that a job has processed.

    `basis` is a fingerprint of the job's other dependencies; changing it invalidates the checkpoint.
    Jobs update the checkpoint last, so responses from an interrupted run are reprocessed.
    """

    def __init__(self, warehouse: Warehouse, job: str, basis: str = ""):
        self._table = warehouse[
            TableSpec(f"{job}_answer_log", "response_id bigint", ("response_id",))
        ]
        self._basis = basis
        self._is_current = self._table.marks().get("basis") == basis

    def unread(self, responses: DataFrame, together: str = "response_id") -> DataFrame:
        """Return all responses whose group, keyed by `together`, has an unprocessed response.

        The lookup uses only IDs, so the bodies of other responses are never shuffled or parsed.
        """
        if not self._is_current:
            return responses
        new_df = responses.join(self._table.read(), "response_id", "left_anti")
        return responses.join(
            materialize(new_df.select(together).distinct()), together, "left_semi"
        )

    def record(self, responses: DataFrame) -> None:
        """Mark the given responses as processed."""
        write = self._table.append if self._is_current else self._table.replace
        write(responses, basis=self._basis)
