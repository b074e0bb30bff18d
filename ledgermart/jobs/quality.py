"""Data quality jobs: the hourly watchdog, and feed volume, foreign key and uniqueness checks."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.jobs import outbox
from ledgermart.operators import audits, conflicts, images, monitoring, reports
from ledgermart.operators.monitoring import ALERT_TVL_THRESHOLD, ALERT_PERCENT_THRESHOLD
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import QUOTE_INPUTS, SWAP_INPUTS, Marts
from ledgermart.relational.frames import union_all
from ledgermart.sinks.layouts import BROKEN_REFERENCES, KEY_CONFLICTS
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source
from ledgermart.sources.schemas import STAGING_TABLES


def watchdog_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    min_percent: int = ALERT_PERCENT_THRESHOLD,
    min_pool: int = ALERT_TVL_THRESHOLD,
) -> DataFrame:
    """Check freshness, queues, pool TVL and listed tokens' images, and write the alerts.

    Alerts are not sent directly: each is written once to an outbox table for a notifier to consume.
    """
    marts = Marts(spark, source, as_of)
    marts.inputs.check(*SWAP_INPUTS, *QUOTE_INPUTS, "chain_accounts", "jetton_master")
    return post_alerts(marts, Warehouse.of(spark, output), min_percent, min_pool)


def broken_reference_audit(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Count foreign key violations and store them for re-indexing."""
    inputs = Inputs.of(spark, source)
    inputs.check(
        *(name for fk in audits.FOREIGN_KEYS for name in (fk.table, fk.target_table))
    )
    check_results = audits.check_foreign_keys(inputs)
    violations = check_results.filter(col("broken_value").isNotNull())
    Warehouse.of(spark, output)[BROKEN_REFERENCES].replace(violations)
    return audits.summarize_foreign_key_checks(check_results)


def feed_floor_checks(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    min_percent: int = monitoring.MIN_HOURLY_COUNT_PERCENT,
) -> DataFrame:
    """Check hourly event counts against a minimum to catch feeds that are fresh but low in volume.

    Returns results for every hour. Each breach in the last full hour is written once to the outbox.
    """
    marts = Marts(spark, source, as_of)
    event_time = timestamp_seconds("utime").alias("time")
    marts.inputs.check(*SWAP_INPUTS, "nft_transfers")
    feeds = {
        "dex_swaps": marts.dex_swaps.select("platform", col("swap_time").alias("time")),
        "chain_transactions": marts.inputs["chain_transactions"].select(event_time),
    }
    for feed_name in ("jetton_operations", "nft_transfers"):
        feeds[feed_name] = (
            marts.inputs[feed_name].select("msg_id", event_time).distinct()
        )
    events = union_all(df.withColumn("feed", lit(name)) for name, df in feeds.items())
    results = materialize(
        monitoring.check_hourly_counts(events, marts.as_of, min_percent)
    )
    outbox.enqueue_messages(
        Warehouse.of(spark, output),
        monitoring.build_low_count_alerts(results, marts.as_of),
    )
    return results


def key_conflict_report(
    spark: SparkSession, source: Source, output: Output = None, staged: bool = True
) -> DataFrame:
    """Compare the conflicting rows that block publishing swaps, pool reserves or NFT owners.

    With `staged`, rows in the staging tables are treated as loaded. Only the report is written.
    """
    inputs = Inputs.of(spark, source)
    for target, staging in STAGING_TABLES.items() if staged else ():
        combined = conflicts.with_staged_rows(inputs[target], inputs[staging])
        inputs = inputs.supplying(**{target: combined})
    marts = Marts(spark, inputs, keep_candidates=True)
    marts.wallet_tokens = materialize(marts.wallet_tokens)
    checks = {
        "dex_swaps": lambda: marts.checked_swaps,
        "dex_pool_balances": lambda: marts.check_reserves(every_wallet=True),
        "nft_marts_job": lambda: marts.checked_nft_owners,
    }

    def diff_conflicts(mart: str) -> DataFrame:
        return conflicts.diff_versions(checks[mart]().rivals).withColumn(
            "mart", lit(mart)
        )

    report = Warehouse.of(spark, output)[KEY_CONFLICTS]
    report.replace(
        union_all(
            run_in_parallel(spark, (partial(diff_conflicts, mart) for mart in checks))
        )
    )
    return report.read()


def post_alerts(
    marts: Marts,
    warehouse: Warehouse,
    min_percent: int = ALERT_PERCENT_THRESHOLD,
    min_pool: int = ALERT_TVL_THRESHOLD,
) -> DataFrame:
    """Write the alerts for `marts.as_of` to the outbox and return them."""
    builds = marts.inputs["earlier_builds"]
    checks = [
        lambda: marts.freshness,
        partial(monitoring.latest_pool_alerts, builds, min_percent, min_pool),
        partial(reports.top_list, builds, marts.as_of),
        partial(images.token_images, marts.inputs["jetton_master"]),
    ]
    results = run_in_parallel(warehouse.spark, checks)
    messages = materialize(monitoring.build_alert_messages(*results, as_of=marts.as_of))
    outbox.enqueue_messages(warehouse, messages)
    return messages
