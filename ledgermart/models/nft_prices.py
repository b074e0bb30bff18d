"""NFT sale price prediction from historical deals.

Log price is modelled as the market mean plus a collection effect and an item effect. Effects with
less supporting data are shrunk further towards zero (empirical Bayes). The model is stored as a
table, so it scales with the number of items without having to fit in memory.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    var_pop,
)

from ledgermart.constants import DEFAULT_AS_OF, NANO
from ledgermart.functions.amounts import coalesce_zero
from ledgermart.functions.times import timestamp_lit, resolve_as_of
from ledgermart.operators import nft
from ledgermart.plans.marts import Marts
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import skew_join
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Source

# `level` is market, collection or address; `plain_effect` is the effect before shrinkage.
PRICE_MODEL = TableSpec(
    "nft_price_model",
    "level string, member string, effect double, plain_effect double",
    key=("level", "member"),
)
PRICE_QUALITY = TableSpec(
    "nft_price_quality",
    "trained_until timestamp, deals bigint, model_error double, baseline_error double",
    key=("trained_until",),
)

LEVELS = ("collection", "address")


def nft_price_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    holdout_days: int = 14,
) -> DataFrame:
    """Train on older deals and predict prices, in nanotons, for the holdout period.

    Scoring uses the persisted model. Its mean absolute log error is written alongside that of a
    baseline, the collection's geometric mean price.
    """
    marts = Marts(spark, source)
    warehouse = Warehouse.of(spark, output)
    cutoff = timestamp_lit(resolve_as_of(as_of) - timedelta(days=holdout_days))
    collections = nft.items(marts.inputs["nft_contracts"]).select(
        "address", "collection"
    )
    paid_deals = marts.nft_deals.filter(col("price") > 0)
    deals = materialize(skew_join(paid_deals, collections, ["address"], "left"))

    model = warehouse[PRICE_MODEL]
    model.replace(fit_price_model(deals.filter(col("deal_time") < cutoff)))
    holdout = deals.filter(col("deal_time") >= cutoff)
    scored = materialize(predict_prices(holdout, model.read()))
    error_metrics = (
        avg(F.abs(log(col(f"{prefix}_price") / col("price")))).alias(name)
        for name, prefix in {
            "model_error": "predicted",
            "baseline_error": "baseline",
        }.items()
    )
    warehouse[PRICE_QUALITY].replace(
        scored.agg(
            cutoff.alias("trained_until"), count("*").alias("deals"), *error_metrics
        )
    )
    return scored.select("msg_id", "address", "price", "predicted_price")


def fit_price_model(deals: DataFrame) -> DataFrame:
    """Compute the `PRICE_MODEL` rows. With no deals, the model predicts one TON for every item."""
    market_mean = coalesce(avg(log("price")), log(lit(NANO)))
    market = deals.agg(lit("market").alias("level"), market_mean.alias("effect"))
    effects = [market]
    residuals = deals.select(
        *LEVELS, (log("price") - market.first().effect).alias("residual")
    )
    for level in LEVELS:
        effects.append(_fit_shrunk_effects(residuals, level))
        residuals = _with_effect(residuals, effects[-1], level).withColumn(
            "residual", col("residual") - coalesce_zero(f"{level}_effect")
        )
    return union_all(effects)


def predict_prices(items: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_price` and `baseline_price` to rows with an `address` and a `collection`."""
    market_mean = model.filter(col("level") == "market").first().effect
    joined = items
    for level in LEVELS:
        joined = _with_effect(joined, model, level)
    total_effect = sum(coalesce_zero(f"{level}_effect") for level in LEVELS)
    return joined.select(
        *items.columns,
        exp(market_mean + total_effect).alias("predicted_price"),
        exp(market_mean + coalesce_zero("collection_plain_effect")).alias(
            "baseline_price"
        ),
    )


def _fit_shrunk_effects(residuals: DataFrame, level: str) -> DataFrame:
    """Compute each group's mean residual, shrunk by the ratio of signal to total variance."""
    deal_count = col("deals")
    mean = col("plain_effect")
    group_stats = materialize(
        residuals.dropna(subset=[level])
        .groupBy(lit(level).alias("level"), col(level).alias("member"))
        .agg(
            count("*").alias("deals"),
            avg("residual").alias("plain_effect"),
            (var_pop("residual") * count("*")).alias("scatter"),
        )
    )
    # If no group has multiple deals, noise and signal variance are unidentifiable; split evenly.
    noise_var = coalesce(
        try_divide(F.sum("scatter"), F.sum(deal_count - 1)), avg(mean * mean) / 2
    )
    signal_var = greatest(avg(mean * mean) - noise_var * avg(1 / deal_count), lit(0.0))
    noise_var, signal_var = map(
        lit, group_stats.agg(coalesce_zero(noise_var), signal_var).first()
    )
    shrinkage_factor = coalesce_zero(
        try_divide(signal_var, signal_var + noise_var / deal_count)
    )
    return group_stats.withColumn("effect", shrinkage_factor * mean)


def _with_effect(df: DataFrame, model: DataFrame, level: str) -> DataFrame:
    effects = model.filter(col("level") == level).select(
        "member", "effect", "plain_effect"
    )
    level_effects = effects.toDF(level, f"{level}_effect", f"{level}_plain_effect")
    return skew_join(df, level_effects, [level], "left")
