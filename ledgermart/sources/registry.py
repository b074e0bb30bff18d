"""Curated lookup tables from `market_registry`, with one function per entry kind.

These tables grow with pools and listings, so joins to them have no broadcast hint: Spark broadcasts
them while their measured size is under the broadcast threshold and uses a shuffle join otherwise.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermart.constants import COIN
from ledgermart.relational.frames import literal_rows
from ledgermart.relational.joins import with_membership
from ledgermart.relational.keys import first_per_key

MAX_INLINED_WRAPPERS = 1000

_wrapper_cache: WeakKeyDictionary[DataFrame, list[str] | None] = WeakKeyDictionary()


def get_registry_entries(registry: DataFrame, kind: str) -> DataFrame:
    """Return the registry entries of the given kind."""
    return registry.filter(col("kind") == kind)


def get_swap_pools(registry: DataFrame) -> DataFrame:
    """Return the DEX pools that execute swaps: platform, address, type, sub_op."""
    return get_registry_entries(registry, "dex_pool").select(
        "platform", "address", "type", "sub_op"
    )


def get_chain_pools(registry: DataFrame) -> DataFrame:
    """Return pools whose reserves come from on-chain data, keeping the first entry per address."""
    pools = get_registry_entries(registry, "lp").select(
        "address", "platform", "type", "entry_id"
    )
    return first_per_key(pools, ["address"], ["entry_id"]).drop("entry_id")


def get_listed_pairs(registry: DataFrame, exchange: str) -> DataFrame:
    """Map an exchange's pair names to tokens, keeping the first entry per pair name."""
    pairs = (
        get_registry_entries(registry, "cex_pair")
        .filter(col("platform") == exchange)
        .select(
            "pair_name",
            "address",
            "symbol",
            "token_position",
            "price_multiplier",
            "entry_id",
        )
    )
    return first_per_key(pairs, ["pair_name"], ["entry_id"]).drop("entry_id")


def coin_tokens(registry: DataFrame) -> DataFrame:
    """Return the native coin and its wrapper tokens in a single `token` column."""
    native_coin_df = literal_rows(registry.sparkSession, "token string", [(COIN,)])
    return (
        _get_wrapper_addresses(registry).toDF("token").union(native_coin_df).distinct()
    )


def with_coin_flags(df: DataFrame, registry: DataFrame, **flags: str) -> DataFrame:
    """For each `flag=column`, add a flag for whether `column` is the native coin or a wrapper.

    There are usually few enough wrappers to inline in an `isin` predicate; otherwise a join is
    used. The inline list is collected once per `registry` DataFrame and cached.
    """
    if registry not in _wrapper_cache:
        wrapper_rows = _get_wrapper_addresses(registry).take(MAX_INLINED_WRAPPERS + 1)
        can_inline = len(wrapper_rows) <= MAX_INLINED_WRAPPERS
        _wrapper_cache[registry] = (
            [address for (address,) in wrapper_rows] if can_inline else None
        )
    if (wrappers := _wrapper_cache[registry]) is not None:
        is_coin = {
            flag: col(column).isin(COIN, *wrappers) for flag, column in flags.items()
        }
        return df.withColumns(
            {flag: expr.eqNullSafe(True) for flag, expr in is_coin.items()}
        )
    for flag, column in flags.items():
        df = with_membership(df, column, coin_tokens(registry), flag)
    return df


def _get_wrapper_addresses(registry: DataFrame) -> DataFrame:
    return get_registry_entries(registry, "ton_alias").select("address").dropna()
