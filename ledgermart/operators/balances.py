"""Token balances, computed by applying subsequent operations to each wallet's latest state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgermart.functions.amounts import coalesce_zero
from ledgermart.operators.transfers import with_token
from ledgermart.relational.frames import explode_variants
from ledgermart.relational.joins import bloom_filter, bloom_filter_any, skew_join
from ledgermart.relational.keys import last_per_key
from ledgermart.relational.running import (
    assign_range_blocks,
    with_following_aggregates,
    with_preceding_aggregates,
)
from ledgermart.sinks.scratch import materialize

_WALLET = "wallet_address"

# Join key between postings and wallets. A transfer does not identify the receiving wallet, so it
# posts to an inbox account keyed by owner and token, which maps to every wallet with that pair.
ACCOUNT_KEY = ["party", "is_inbox", "inbox_token"]

_POSTING_KINDS = ("transfer", "mint", "burn")
_POSTING_COLUMNS = (
    "msg_id",
    "kind",
    "created_lt",
    "utime",
    "wallet",
    "destination_owner",
    "amount",
)


def wallet_states(wallets: DataFrame, account_states: DataFrame) -> DataFrame:
    """Inner-join parsed wallet states to their account states to add `last_tx_lt`."""
    return wallets.withColumnRenamed("address", _WALLET).join(
        account_states.select("state_id", "last_tx_lt"), "state_id"
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return each wallet's latest state, with its state count and balance summed over states."""
    latest = F.max(
        struct("last_tx_lt", "state_id", "owner", "jetton_master", "balance")
    )
    fields = ["state_id", "owner", "jetton_master", "balance", "last_tx_lt"]
    return states.groupBy(_WALLET).agg(
        *(latest[field].alias(field) for field in fields),
        count("*").alias("state_count"),
        F.sum("balance").alias("all_states_balance"),
    )


def postings(operations: DataFrame, tokens: DataFrame) -> DataFrame:
    """Convert successful operations to postings: `ACCOUNT_KEY`, type, delta, ref_id, lt, utime.

    Each operation posts a signed delta to its wallet. Transfers also post to the recipient's inbox.
    """
    kind, amount = col("kind"), col("amount")
    deduplicated = (
        operations.filter(col("successful") & kind.isin(*_POSTING_KINDS))
        .select(*_POSTING_COLUMNS)
        .distinct()
    )
    is_transfer = kind == "transfer"
    wallet_posting = {
        **_wallet_account_key("wallet"),
        "type": when(is_transfer, "transfer_out").otherwise(kind),
        "delta": when(kind == "mint", amount).otherwise(-amount),
    }
    inbox_posting = {
        **_inbox_account_key(when(is_transfer, col("destination_owner"))),
        "type": lit("transfer_in"),
        "delta": amount,
    }
    return (
        with_token(deduplicated, tokens, "left")
        .withColumnsRenamed({"msg_id": "ref_id", "created_lt": "lt"})
        .select(
            explode_variants(wallet_posting, inbox_posting), "ref_id", "lt", "utime"
        )
        .dropna(subset=ACCOUNT_KEY)
    )


def get_postings_since(
    latest: DataFrame, operations: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return a superset of the `postings` not yet reflected in the materialized `latest_states`.

    Most operations predate the states of both their wallets. These are pruned using address
    hashes, so only the remaining rows are shuffled in full. Hash collisions can retain an
    unneeded operation but never drop a required one.
    """
    accounts = explode(array("wallet", xxhash64("owner", "jetton_master"))).alias(
        "account"
    )
    watermarks = (
        latest.select("last_tx_lt", *_hashed(_WALLET, "owner", "jetton_master"))
        .withColumnRenamed(_WALLET, "wallet")
        .select("last_tx_lt", accounts)
        .groupBy("account")
        .agg(F.min("last_tx_lt").alias("last_tx_lt"))
    )
    hashed_ops = (
        operations.filter("successful")
        .withColumnRenamed("destination_owner", "owner")
        .select("msg_id", "created_lt", *_hashed("wallet", "owner"))
    )
    token_ops = with_token(
        hashed_ops, tokens.select(_hashed("wallet", "jetton_master")), "left"
    )
    joined = skew_join(
        token_ops.select("msg_id", "created_lt", accounts), watermarks, ["account"]
    )
    new_ids = materialize(
        joined.filter(col("created_lt") > col("last_tx_lt")).select("msg_id")
    )
    return get_postings_for_subset(
        bloom_filter(operations, new_ids, ["msg_id"]), tokens
    )


def get_postings_for_subset(operations: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return `postings` for a subset of operations, shuffling only their wallets' token rows."""
    subset = materialize(operations.select("successful", *_POSTING_COLUMNS))
    return postings(subset, bloom_filter(tokens, subset, ["wallet"]))


def key_by_account(wallets: DataFrame) -> DataFrame:
    """Explode each wallet row into one row per `ACCOUNT_KEY`: its own account and its inbox."""
    accounts = explode_variants(
        _wallet_account_key(_WALLET), _inbox_account_key("owner")
    )
    return wallets.select("*", accounts).dropna(subset=ACCOUNT_KEY)


def find_wallets_with_postings(wallets: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return the distinct `wallet_address` values affected by the given postings."""
    accounts = materialize(postings_df.select(*ACCOUNT_KEY).distinct())
    matched = skew_join(
        bloom_filter(key_by_account(wallets), accounts, ACCOUNT_KEY),
        accounts,
        ACCOUNT_KEY,
    )
    return matched.select(_WALLET).distinct()


def build_ledger(
    states: DataFrame, latest: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Build the entries that sum to each wallet's balance: its states and subsequent postings."""
    opening_balances = (
        states.drop("owner")
        .join(latest.select(_WALLET, "owner"), _WALLET)
        .select(
            _WALLET,
            lit("balance").alias("type"),
            col("state_id").alias("ref_id"),
            "owner",
            col("last_tx_lt").alias("lt"),
            col("balance").alias("delta"),
        )
    )
    movements = postings_df.join(key_by_account(latest), ACCOUNT_KEY).filter(
        col("lt") > col("last_tx_lt")
    )
    return opening_balances.unionByName(movements.select(*opening_balances.columns))


def compute_balance_deltas(states: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Aggregate the postings after each state.

    Returns wallet_address, last_tx_lt, delta, movements and last_lt for states with later postings.
    """
    account_deltas = with_following_aggregates(
        key_by_account(states).select(
            *ACCOUNT_KEY, _WALLET, col("last_tx_lt").alias("lt")
        ),
        postings_df,
        ACCOUNT_KEY,
        "lt",
        delta=(F.sum, "delta"),
        movements=(F.sum, lit(1)),
        last_lt=(F.max, "lt"),
    )
    return account_deltas.groupBy(_WALLET, col("lt").alias("last_tx_lt")).agg(
        F.sum("delta").alias("delta"),
        F.sum("movements").alias("movements"),
        F.max("last_lt").alias("last_lt"),
    )


def compute_current_balances(latest: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Compute each wallet's current balance under two definitions.

    `balance` is the sum of its `build_ledger` entries, including all stored states; holder counts
    and pool reserves are based on it. `balance_newest` starts from the latest state only.
    """
    deltas = compute_balance_deltas(latest, postings_df).select(_WALLET, "delta")
    return latest.join(deltas, _WALLET, "left").select(
        _WALLET,
        "owner",
        "jetton_master",
        (col("all_states_balance") + coalesce_zero("delta")).alias("balance"),
        (col("balance") + coalesce_zero("delta")).alias("balance_newest"),
    )


def filter_wallet_operations(wallets: DataFrame, operations: DataFrame) -> DataFrame:
    """Filter to operations on the materialized `wallets` or addressed to their owners.

    Uses Bloom filters, so the result may include false positives.
    """
    filter_keys = wallets.select("address", "owner").toDF("wallet", "destination_owner")
    return bloom_filter_any(operations, filter_keys, filter_keys.columns)


def compute_balances_for_wallets(
    wallet_subset: DataFrame,
    account_states: DataFrame,
    operations: DataFrame,
    tokens: DataFrame,
) -> DataFrame:
    """Run `compute_current_balances` for a small subset of wallets, given all their rows.

    Only the operations returned by `filter_wallet_operations` are shuffled.
    """
    wallets = materialize(wallet_subset)
    states = wallet_states(wallets, bloom_filter(account_states, wallets, ["state_id"]))
    latest = materialize(latest_states(states))
    wallet_ops = filter_wallet_operations(wallets, operations)
    postings_df = get_postings_since(
        latest, wallet_ops, bloom_filter(tokens, wallet_ops, ["wallet"])
    )
    return compute_current_balances(latest, postings_df)


def reconcile_states(
    states: DataFrame, latest: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Reconcile the balance change between consecutive states with the postings in that interval.

    Interval totals are the totals since the earlier state minus the totals since the later one.
    """
    state_key = [_WALLET, "last_tx_lt"]
    multi_state_wallets = latest.filter(col("state_count") > 1).select(
        _WALLET, "owner", "jetton_master"
    )
    state_history = skew_join(
        states.drop("owner", "jetton_master"), multi_state_wallets, [_WALLET]
    )
    snapshots = materialize(last_per_key(state_history, state_key, ["state_id"]))
    value_cols = ["last_tx_lt", "balance", "movements", "delta"]
    snapshots = materialize(
        snapshots.join(
            compute_balance_deltas(snapshots, postings_df), state_key, "left"
        ).select(_WALLET, *value_cols)
    )
    intervals = with_preceding_aggregates(
        assign_range_blocks(snapshots.fillna(0), [_WALLET], ["last_tx_lt"]),
        [_WALLET],
        ["last_tx_lt"],
        earlier=(F.max, struct(*value_cols)),
    )
    state_change = col("balance") - col("earlier.balance")
    ledger_change = col("earlier.delta") - col("delta")
    return intervals.dropna(subset=["earlier"]).select(
        _WALLET,
        col("earlier.last_tx_lt").alias("from_lt"),
        col("last_tx_lt").alias("to_lt"),
        state_change.alias("state_change"),
        (col("earlier.movements") - col("movements")).alias("movements"),
        ledger_change.alias("ledger_change"),
        (state_change - ledger_change).alias("unexplained"),
    )


def _hashed(*address_cols: str) -> list[Column]:
    return [xxhash64(name).alias(name) for name in address_cols]


def _wallet_account_key(wallet: str) -> dict[str, Column | str]:
    return {"party": wallet, "is_inbox": lit(False), "inbox_token": lit("")}


def _inbox_account_key(owner: Column | str) -> dict[str, Column | str]:
    return {"party": owner, "is_inbox": lit(True), "inbox_token": "jetton_master"}
