"""Current pool reserves, taken from contract readings or derived from on-chain data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    when,
)

from ledgermart.constants import COIN, ROUTER_PLATFORM
from ledgermart.functions.amounts import AMOUNT, coalesce_zero, total
from ledgermart.operators.transfers import (
    get_transfer_attempts,
    wallet_tokens,
    with_token,
)
from ledgermart.relational.frames import explode_variants
from ledgermart.relational.joins import bloom_filter, bloom_join, skew_join
from ledgermart.relational.keys import KeyCheckResult, check_unique_key, last_per_key
from ledgermart.relational.running import with_row_number
from ledgermart.sinks.scratch import materialize, materialize_measuring
from ledgermart.sources.registry import get_chain_pools, get_registry_entries

_RESERVE_COLUMNS = [
    "address",
    "platform",
    "type",
    "jetton_a",
    "jetton_b",
    "balance_a",
    "balance_b",
]


def received_tokens(
    operations: DataFrame, tokens: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count transfer attempts into registered pools, returning (address, token, transfers)."""
    keyed_operations = operations.withColumnRenamed("destination_owner", "address")
    pools = get_chain_pools(registry)
    candidate_operations = bloom_filter(keyed_operations, pools, ["address"])
    pool_operations = skew_join(candidate_operations, pools, ["address"], "left_semi")
    sender_tokens = bloom_filter(tokens, candidate_operations, ["wallet"])
    return (
        with_token(
            get_transfer_attempts(pool_operations, "address", "wallet"), sender_tokens
        )
        .groupBy("address", col("jetton_master").alias("token"))
        .agg(count("*").alias("transfers"))
    )


def with_activity_rank(transfer_counts: DataFrame) -> DataFrame:
    """Add `activity_rank`, numbering each pool's `received_tokens` by descending transfer count."""
    return with_row_number(
        transfer_counts, ["address"], _transfer_count_desc_order(), "activity_rank"
    )


def infer_token_pairs(transfer_counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Infer each registered pool's asset pair from its top `received_tokens` by transfer count."""
    activity_window = Window.partitionBy("address").orderBy(
        *_transfer_count_desc_order()
    )
    top_tokens = (
        transfer_counts.withColumn("place", row_number().over(activity_window))
        .filter(col("place") <= 2)
        .groupBy("address")
        .agg(
            min_by("token", "place").alias("busiest"),
            F.max("token").alias("greater"),
            F.min("token").alias("smaller"),
        )
    )
    has_two_tokens = (col("type") == "token2token") & (col("greater") != col("smaller"))
    pair = when(col("type") == "ton2token", array("busiest", lit(COIN))).when(
        has_two_tokens, array("greater", "smaller")
    )
    return top_tokens.join(get_chain_pools(registry), "address").select(
        "address",
        "platform",
        "type",
        pair[0].alias("jetton_a"),
        pair[1].alias("jetton_b"),
    )


def compute_coin_balances(
    pairs: DataFrame,
    account_states: DataFrame,
    messages: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Compute each coin pool's balance as its latest state balance plus later net message flows.

    Each message is charged the full fee of its transaction. Inflows and outflows share one scan of
    `messages` and one join to `transactions`.
    """
    coin_pools = pairs.filter(col("jetton_b") == COIN).select("address")
    candidate_states = bloom_filter(account_states, coin_pools, ["address"])
    states = skew_join(candidate_states, coin_pools, ["address"], "left_semi").select(
        "address",
        "last_tx_lt",
        "state_id",
        col("balance").cast(AMOUNT).alias("state_balance"),
    )
    latest_states = last_per_key(states, ["address"], ["last_tx_lt", "state_id"])
    latest_states, min_lt = materialize_measuring(latest_states, F.min("last_tx_lt"))
    message_endpoints = messages.select(
        col("value").cast(AMOUNT),
        explode_variants(
            {"address": "destination", "tx_id": "in_tx_id", "inbound": lit(True)},
            {"address": "source", "tx_id": "out_tx_id", "inbound": lit(False)},
        ),
    )
    succeeded = (col("action_result_code") == 0) & (col("compute_exit_code") == 0)
    flows = (
        bloom_join(message_endpoints, latest_states, ["address"])
        .join(transactions.filter(succeeded & (col("lt") > min_lt)), "tx_id")
        .filter(col("lt") > col("last_tx_lt"))
        .groupBy("address")
        .agg(
            total(col("value") - col("fee"), col("inbound")).alias("incoming"),
            total(col("value") + col("fee"), ~col("inbound")).alias("outgoing"),
        )
    )
    incoming = coalesce_zero("incoming")
    outgoing = coalesce_zero("outgoing")
    return latest_states.join(flows, "address", "left").select(
        "address",
        "state_balance",
        incoming.alias("incoming"),
        outgoing.alias("outgoing"),
        (col("state_balance") + incoming - outgoing).alias("balance_ton"),
    )


def read_reserves(readings: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return each pool's latest reading, resolving router pools' wallet addresses to tokens."""
    pools = materialize(
        last_per_key(readings, ["platform", "address"], ["last_update_time"])
    )
    sides = ["jetton_a", "jetton_b"]
    is_router_pool = col("platform") == ROUTER_PLATFORM
    router_wallets = pools.filter(is_router_pool).select(
        explode(array(*sides)).alias("address")
    )
    tokens = wallet_tokens(
        bloom_join(wallets, router_wallets, ["address"], "left_semi")
    )
    for side in sides:
        pools = (
            skew_join(pools, tokens.toDF(side, "token"), [side], "left")
            .withColumn(side, when(is_router_pool, col("token")).otherwise(col(side)))
            .drop("token")
        )
    return pools.withColumn("type", lit("get")).select(*_RESERVE_COLUMNS)


def filter_pool_wallets(wallets: DataFrame, registry: DataFrame) -> DataFrame:
    """Return all rows for wallets that are owned by a registered pool in at least one state."""
    pools = get_registry_entries(registry, "lp").select(col("address").alias("owner"))
    pool_wallets = materialize(
        bloom_join(wallets, pools, ["owner"], "left_semi").select("address")
    )
    return bloom_join(wallets, pool_wallets, ["address"], "left_semi")


def compute_chain_reserves(
    pairs: DataFrame,
    balances: DataFrame,
    coin_balances: DataFrame,
    include_all_wallets: bool = False,
) -> DataFrame:
    """Compute the reserves of registered pools from their wallet and coin balances.

    Reserves are ambiguous when a pool's wallets hold different positive balances of one token. The
    minimum and maximum are enough to detect the conflict, so each pool yields at most four rows.
    Set `include_all_wallets` to return every combination instead.
    """
    holding_key = ["address", "jetton_master"]
    holdings = (
        balances.filter(col("balance") > 0)
        .select(col("owner").alias("address"), "jetton_master", "balance")
        .join(pairs, "address", "left_semi")
    )
    extremes = explode(array_distinct(array(F.min("balance"), F.max("balance"))))
    holdings = materialize(
        holdings.distinct()
        if include_all_wallets
        else holdings.groupBy(*holding_key).agg(extremes)
    )
    coin_reserve = when(col("type") == "ton2token", col("balance_ton"))
    return (
        pairs.join(
            holdings.toDF("address", "jetton_a", "balance_a"), ["address", "jetton_a"]
        )
        .join(
            holdings.toDF("address", "jetton_b", "balance_b"),
            ["address", "jetton_b"],
            "left",
        )
        .join(coin_balances, "address", "left")
        .withColumn("balance_b", coin_reserve.otherwise(col("balance_b")))
        .select(*_RESERVE_COLUMNS)
    )


def combine_pool_reserves(
    reading_reserves: DataFrame,
    chain_reserves: DataFrame,
    materialize_candidates: bool = False,
) -> KeyCheckResult:
    """Combine pools with two known tokens and two positive reserves into one row per address.

    Set `materialize_candidates` to materialize the rows that the result's `rivals` are derived from.
    """
    pools = reading_reserves.unionByName(chain_reserves).dropna(
        subset=["jetton_a", "jetton_b"]
    )
    pools = pools.filter((col("balance_a") > 0) & (col("balance_b") > 0))
    return check_unique_key(
        materialize(pools) if materialize_candidates else pools, "address"
    )


def _transfer_count_desc_order() -> list[Column]:
    return [desc("transfers"), desc("token")]
