"""Backfill jobs for history tables, partitioned by date so any date range can be recomputed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import DAY, DateRange, resolve_as_of
from ledgermart.operators import prices, sketches
from ledgermart.plans.marts import SWAP_INPUTS, Marts
from ledgermart.sinks.layouts import MARKET_HISTORY, OWNER_SKETCHES
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Source


def market_backfill_hourly(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill each token's hourly price and 24-hour volume for a date range (default: all dates).

    Fills in history that the scheduled builds never covered. Dates outside the range are unchanged.
    """
    marts = Marts(spark, source)
    date_range = DateRange(first_date, last_date)
    marts.inputs.check(*SWAP_INPUTS)
    trades = marts.direct_trades.filter(
        date_range.holds(col("swap_time"), lookback=DAY)
    )
    history = prices.compute_hourly_last_trade_prices(
        trades, resolve_as_of(as_of), marts.rules.recent_trades
    )
    table = Warehouse.of(spark, output)[MARKET_HISTORY]
    table.replace(history.filter(date_range.holds(col("as_of"))), date_range)
    return table.read(date_range)


def approx_rolling_owners(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Estimate each token's daily, weekly and monthly active owners from stored daily sketches.

    Sketches are rebuilt from transfers only for the given date range (default: all dates).
    """
    marts = Marts(spark, source)
    date_range = DateRange(first_date, last_date)
    marts.inputs.check("jetton_operations", "jetton_wallets")
    transfers = marts.transfers.filter(date_range.holds(col("transfer_time")))
    table = Warehouse.of(spark, output)[OWNER_SKETCHES]
    table.replace(
        sketches.build_owner_sketches(transfers, DAY, "day_start"), date_range
    )
    return sketches.estimate_rolling_active_owners(table.read())
