"""Jobs that rebuild NFT owners and deals every 20 minutes."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.operators import nft
from ledgermart.plans.marts import Marts
from ledgermart.sinks.layouts import NFT_DEALS, NFT_OWNERS
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Source

_DEAL_INPUTS = ("nft_contracts", "nft_transfers")


def nft_marts_job(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish each item's owner and asking price, then publish the deals.

    Returns the owners. If any items conflict, they are excluded and neither table is updated.
    """
    marts = Marts(spark, source)
    warehouse = Warehouse.of(spark, output)
    marts.inputs.check(*_DEAL_INPUTS, "account_state")
    owners = publish_owners(marts, warehouse)
    if warehouse.may_write(NFT_DEALS, after=[NFT_OWNERS]):
        publish_deals(marts, warehouse)
    return owners


def nft_deals(spark: SparkSession, source: Source, output: Output = None) -> DataFrame:
    """Rebuild and publish all completed sales with seller, buyer and price."""
    marts = Marts(spark, source)
    marts.inputs.check(*_DEAL_INPUTS)
    return publish_deals(marts, Warehouse.of(spark, output))


def publish_owners(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Publish owners if no item has a key conflict. Always return the non-conflicting rows."""
    warehouse.publish(NFT_OWNERS, marts.checked_nft_owners)
    return marts.checked_nft_owners.rows


def publish_deals(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Overwrite the deals table and return its contents."""
    table = warehouse[NFT_DEALS]
    listings = nft.sales(marts.inputs["nft_contracts"])
    table.replace(nft.find_completed_deals(listings, marts.inputs["nft_transfers"]))
    return table.read()
