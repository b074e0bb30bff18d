"""Traverse the message graph from a transfer to its upstream or downstream transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col, element_at, explode, when

from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import bloom_join, with_bloom_flag
from ledgermart.sinks.scratch import materialize

# Hops from a transfer request to its receiver: one to the receiver's wallet, one to the receiver.
RELAY_HOPS = 2

_LINK_COLUMNS = ("msg_id", "in_tx_id", "out_tx_id")


@dataclass(frozen=True)
class Walks:
    """Result of a message graph traversal.

    `ends` holds the start row's columns and the final `tx_id` of each fully indexed path. `stuck`
    holds the `msg_id` of start rows with a path through a transaction that is not yet indexed.
    """

    ends: DataFrame
    stuck: DataFrame


def message_links(messages: DataFrame) -> DataFrame:
    """Materialize message and transaction IDs for reuse across full-history traversal steps."""
    return materialize(messages.select(*_LINK_COLUMNS))


def walk_messages(
    start_messages: DataFrame, links: DataFrame, transactions: DataFrame
) -> Walks:
    """Traverse from each starting `msg_id` to a transaction of the transfer's counterparty.

    If `forward` is true, the target is the receiver's transaction, `RELAY_HOPS` messages
    downstream. Otherwise it is the sender's transaction, which emitted the message.

    `links` can be the messages or their `message_links`. Transactions are read once for all steps.
    Each step is materialized, and only the rows it reaches in the two large tables are shuffled.
    """
    links = links.select(*_LINK_COLUMNS)
    is_forward = col("forward")
    last_tx_id = element_at("path", -1)
    first_tx_id = when(is_forward, col("in_tx_id")).otherwise(col("out_tx_id"))
    start_links = bloom_join(links, start_messages, ["msg_id"])
    steps = [
        materialize(
            start_links.select(
                *start_messages.columns, array(first_tx_id).alias("path")
            )
        )
    ]
    extended_path = array_append("path", col("in_tx_id")).alias("path")
    for _ in range(RELAY_HOPS):
        forward_paths = steps[-1].filter(is_forward).withColumn("out_tx_id", last_tx_id)
        forward_paths = bloom_join(links.drop("msg_id"), forward_paths, ["out_tx_id"])
        forward_paths = forward_paths.select(*start_messages.columns, extended_path)
        steps.append(
            materialize(forward_paths.unionByName(steps[-1].filter(~is_forward)))
        )

    def find_incomplete_paths(paths: DataFrame) -> DataFrame:
        path_txs = paths.select("msg_id", "path", explode("path").alias("tx_id"))
        indexed_txs = bloom_join(
            transactions, path_txs.select("tx_id"), ["tx_id"], "left_semi"
        )
        return path_txs.join(indexed_txs, "tx_id", "left_anti")

    complete_paths = steps[-1].join(
        find_incomplete_paths(steps[-1]), ["msg_id", "path"], "left_anti"
    )
    return Walks(
        ends=complete_paths.select(*start_messages.columns, last_tx_id.alias("tx_id")),
        stuck=find_incomplete_paths(union_all(steps)).select("msg_id"),
    )


def prefilter_next_messages(endpoints: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep messages one hop past a materialized `Walks.ends` in the traversal direction.

    Uses Bloom filters, so the result may include a few false positives.
    """
    forward_ids, backward_ids = (
        endpoints.filter(condition).select("tx_id")
        for condition in ("forward", "NOT forward")
    )
    flagged_messages = with_bloom_flag(messages, "out_tx_id", forward_ids, "emitted")
    flagged_messages = with_bloom_flag(
        flagged_messages, "in_tx_id", backward_ids, "consumed"
    )
    return flagged_messages.filter("emitted OR consumed").select(*messages.columns)


def join_outgoing_messages(endpoints: DataFrame, messages: DataFrame) -> DataFrame:
    """Join forward endpoints to their outgoing messages, adding `onward_id` and `destination`."""
    outgoing = messages.select("out_tx_id", "msg_id", "destination")
    return endpoints.join(outgoing.toDF("tx_id", "onward_id", "destination"), "tx_id")
