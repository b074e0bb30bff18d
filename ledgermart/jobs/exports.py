"""Export jobs for a public site or API: the top list as JSON, and token images."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import timestamp_lit, resolve_as_of
from ledgermart.operators import images, reports
from ledgermart.sinks.layouts import IMAGE_CACHE
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source

TOP_LIST_EXPORT = "top_list"

# Maps token metric columns to their field names in the JSON export.
_EXPORTED_METRICS = {
    "price": "price",
    "market_volume_ton": "marketVolume",
    "total_holders": "totalHolders",
    "active_owners_24": "activeOwners24h",
}


def top_list_with_trends(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    min_volume: int = reports.DISPLAY_VOLUME_THRESHOLD,
) -> DataFrame:
    """Export the latest build of the public top list, with each metric's day-over-day change.

    Each export version contains three JSON Lines directories: `jettons` in rank order,
    `platforms`, and a single-row `summary` with the total platform volume and `min_volume`.
    """
    inputs = Inputs.of(spark, source)
    inputs.check("earlier_builds")
    top_list = reports.top_list(
        inputs["earlier_builds"], resolve_as_of(as_of), min_volume
    )
    tokens = materialize(top_list).orderBy("market_volume_rank", "address")
    platforms = reports.latest_platform_volumes(inputs["earlier_builds"]).select(
        col("platform").alias("name"), col("market_volume_ton").alias("marketVolume")
    )
    metrics = {
        name: struct(
            col(metric).alias("value"),
            col(reports.TREND_COLUMNS[metric]).alias("percent"),
        )
        for metric, name in _EXPORTED_METRICS.items()
    }
    datasets = {
        "jettons": tokens.select(
            "name", "address", *(metric.alias(name) for name, metric in metrics.items())
        ),
        "platforms": platforms,
        "summary": platforms.agg(
            timestamp_lit(as_of).alias("asOf"),
            F.sum("marketVolume").alias("total"),
            lit(min_volume).alias("minMarketVolume"),
        ),
    }
    with Warehouse.of(spark, output).new_edition(TOP_LIST_EXPORT) as export_dir:
        for name, df in datasets.items():
            df.write.json(f"{export_dir}/{name}", ignoreNullFields=False)
    return tokens


def jetton_image_cache(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    gateway: str = images.IPFS_GATEWAY,
) -> DataFrame:
    """Cache embedded token images and resolve the URLs of externally hosted ones.

    No images are downloaded, and existing cache entries are not overwritten.
    """
    inputs = Inputs.of(spark, source)
    inputs.check("jetton_master")
    images_df = materialize(images.token_images(inputs["jetton_master"], gateway))
    Warehouse.of(spark, output)[IMAGE_CACHE].insert_new(
        images_df.filter(col("kind") == "embedded")
    )
    return images_df
