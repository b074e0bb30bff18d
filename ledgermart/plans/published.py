"""Reuse tables published by earlier runs as inputs to later runs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from ledgermart.constants import PLATFORM_MART, TOP_MART, TVL_MART
from ledgermart.operators.valuation import with_symbols
from ledgermart.relational.frames import union_all
from ledgermart.sinks import layouts
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs

QUOTE_TABLES = tuple(layouts.EXCHANGE_QUOTES.values())

REUSABLE_TABLES = (
    layouts.DEX_SWAPS,
    layouts.JETTON_BALANCES,
    layouts.POOL_READINGS,
    layouts.DEX_POOL_BALANCES,
    layouts.NFT_OWNERS,
    layouts.NFT_DEALS,
    *QUOTE_TABLES,
)


def with_stored_marts(
    inputs: Inputs, warehouse: Warehouse, tables: Iterable[TableSpec]
) -> Inputs:
    """Return inputs that supply the given marts from the warehouse to avoid rebuilding them."""
    tables = set(tables)
    marts = {
        table.name: warehouse[table].read() for table in tables.difference(QUOTE_TABLES)
    }
    if tables.issuperset(QUOTE_TABLES):
        marts["exchange_quotes"] = union_all(
            warehouse[table].read().select(lit(exchange).alias("platform"), "*")
            for exchange, table in layouts.EXCHANGE_QUOTES.items()
        )
    return inputs.supplying(**marts)


def with_published_marts(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return inputs that supply every reusable mart with data in the warehouse."""
    populated_tables = [
        table for table in REUSABLE_TABLES if warehouse[table].folders()
    ]
    return with_stored_marts(inputs, warehouse, populated_tables)


def with_own_history(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return inputs extended with the warehouse's build history and executor responses."""
    earlier_builds = inputs["earlier_builds"]
    builds = union_all(
        [earlier_builds, read_stored_builds(warehouse, inputs["jetton_master"])]
    )
    responses = inputs["http_responses"].unionByName(
        warehouse[layouts.EXECUTOR_RESPONSES].read()
    )
    return inputs.supplying(
        earlier_builds=builds.select(*earlier_builds.columns), http_responses=responses
    )


def read_stored_builds(warehouse: Warehouse, masters: DataFrame) -> DataFrame:
    """Read the history tables as `earlier_builds` rows, adding current token symbols to pools."""
    histories = {
        TOP_MART: warehouse[layouts.TOP_JETTONS_HISTORY].read(),
        PLATFORM_MART: warehouse[layouts.PLATFORM_VOLUME_HISTORY].read(),
        TVL_MART: with_symbols(warehouse[layouts.TVL_HISTORY].read(), masters),
    }
    return union_all(
        history.withColumns({"mart": lit(mart), "row_id": xxhash64(*history.columns)})
        for mart, history in histories.items()
    )
