"""Collectors that load each exchange's raw responses into its quote history every five minutes.

A run parses only polls with a new response. Each such poll is reprocessed in full, because a late
response can supply the coin's rate or supersede a retry. Changing the exchange's listings causes
all polls to be reprocessed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.constants import CROSS_EXCHANGE, PAIRS_EXCHANGE, SPOT_EXCHANGE
from ledgermart.jobs import outbox
from ledgermart.jobs.answer_log import ResponseCheckpoint
from ledgermart.operators import tickers
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import Marts
from ledgermart.relational.frames import checksum
from ledgermart.sinks.layouts import (
    EXCHANGE_QUOTES,
    UNKNOWN_PAIR_SIGHTINGS,
    UNKNOWN_PAIRS,
    INVALID_RESPONSES,
)
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Source
from ledgermart.sources.registry import get_registry_entries


def pairs_ticker_job(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest quotes from the exchange that lists all its pairs, and report unregistered pairs."""
    return collect_quotes(
        Marts(spark, source), Warehouse.of(spark, output), PAIRS_EXCHANGE
    )


def cross_ticker_job(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest quotes, converting USD tickers at the exchange's own rate for the coin."""
    return collect_quotes(
        Marts(spark, source), Warehouse.of(spark, output), CROSS_EXCHANGE
    )


def spot_ticker_job(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Ingest spot exchange quotes, converting USD tickers at the USD token's latest price."""
    return collect_quotes(
        Marts(spark, source), Warehouse.of(spark, output), SPOT_EXCHANGE
    )


def unknown_pair_outbox_job(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Enqueue an outbox message for each unmapped pair on every poll until the registry maps it.

    Returns the messages for all pairs that are still unmapped. To report each pair only once, a
    notifier can skip messages flagged `is_repeat`.
    """
    marts = Marts(spark, source)
    warehouse = Warehouse.of(spark, output)
    marts.inputs.check("http_responses", "market_registry")
    checkpoint, responses = _get_new_polls(
        marts, warehouse, PAIRS_EXCHANGE, job="unknown_pairs"
    )
    sightings = _track_unknown_pairs(responses, marts.registry, warehouse)
    unknown_pairs = warehouse[UNKNOWN_PAIRS].read()
    outbox.enqueue_messages(
        warehouse, tickers.unknown_pair_messages(sightings, unknown_pairs)
    )
    checkpoint.record(responses)
    return tickers.unknown_pair_messages(
        warehouse[UNKNOWN_PAIR_SIGHTINGS].read(), unknown_pairs
    )


def collect_quotes(marts: Marts, warehouse: Warehouse, exchange: str) -> DataFrame:
    """Store an exchange's new quotes and invalid responses, and return its quote history."""
    inputs, builds = marts.inputs, None
    inputs.check("http_responses", "market_registry")
    if exchange == SPOT_EXCHANGE:
        builds = inputs["earlier_builds"]
    checkpoint, responses = _get_new_polls(marts, warehouse, exchange, job=exchange)
    history = warehouse[EXCHANGE_QUOTES[exchange]]

    def store_quotes() -> None:
        quotes = tickers.exchange_quotes(exchange, responses, marts.registry, builds)
        poll_times = responses.select(col("fetch_time").alias("check_time"))
        existing = history.read(
            history.days_of(poll_times) if history.folders() else []
        )
        history.merge(
            quotes, cleared=existing.join(poll_times, "check_time", "left_semi")
        )

    def report_errors() -> None:
        errors = tickers.build_error_report(exchange, responses, marts.registry)
        warehouse[INVALID_RESPONSES[exchange]].insert_new(errors)

    steps = [store_quotes, report_errors]
    if exchange == PAIRS_EXCHANGE:
        steps.append(
            partial(_track_unknown_pairs, responses, marts.registry, warehouse)
        )
    run_in_parallel(inputs.spark, steps)
    checkpoint.record(responses)
    return history.read()


def _get_new_polls(
    marts: Marts, warehouse: Warehouse, exchange: str, job: str
) -> tuple[ResponseCheckpoint, DataFrame]:
    """Return the job's checkpoint and all parsed responses of polls that have a new response."""
    listings = get_registry_entries(marts.registry, "cex_pair").filter(
        col("platform") == exchange
    )
    checkpoint = ResponseCheckpoint(warehouse, job, basis=checksum(listings))
    raw_responses = marts.inputs["http_responses"].filter(col("source") == exchange)
    polls = checkpoint.unread(raw_responses, together="fetch_time")
    return checkpoint, materialize(tickers.read_answers(polls, exchange))


def _track_unknown_pairs(
    answers: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert and return the unknown-pair sightings in complete polls, and rebuild their summary."""
    sightings = tickers.find_unknown_pair_sightings(answers, registry)
    table = warehouse[UNKNOWN_PAIR_SIGHTINGS]
    table.merge(sightings)
    warehouse[UNKNOWN_PAIRS].replace(tickers.unknown_pairs(table.read(), registry))
    return sightings
