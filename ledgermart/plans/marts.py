"""Intermediate tables shared by queries and jobs, each built lazily on first access."""

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import DAY, timestamp_lit, resolve_as_of
from ledgermart.operators import (
    balances,
    holders,
    market,
    monitoring,
    nft,
    prices,
    readings,
    reserves,
    swaps,
    tickers,
    trades,
    transfers,
    valuation,
    walks,
)
from ledgermart.parallel import run_in_parallel
from ledgermart.relational.joins import bloom_filter, skew_join
from ledgermart.relational.keys import KeyCheckResult, check_unique_key
from ledgermart.sinks.scratch import materialize
from ledgermart.sources.inputs import Inputs, Source

# Input tables of the three base marts that most other marts depend on.
SWAP_INPUTS = (
    "chain_messages",
    "chain_transactions",
    "jetton_operations",
    "jetton_wallets",
    "market_registry",
)
BALANCE_INPUTS = ("account_state", "jetton_operations", "jetton_wallets")
QUOTE_INPUTS = ("http_responses", "market_registry", "earlier_builds")


class mart(cached_property):
    """A cached `Marts` property, overridden by a supplied input table of the same name."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        if self.attrname in instance.inputs.supplied:
            return instance.inputs.supplied[self.attrname]
        with instance.build_locks.setdefault(self.attrname, Lock()):
            if self.attrname in instance.kept and not instance.has(self.attrname):
                setattr(instance, self.attrname, materialize(self.func(instance)))
            return super().__get__(instance, owner)


class Marts:
    """The marts derived from one set of inputs as of a given time.

    Marts with several consumers are materialized once in scratch storage. The rest stay lazy to
    allow predicate pushdown and column pruning. Assigning to a mart overrides it for any marts
    built afterwards. A `checked_` mart is always rebuilt from the inputs for publishing, and
    contains both the rows and their key conflicts.

    `kept` lists lazy marts to materialize on first access because the run reads them repeatedly.
    `keep_candidates` materializes the input of each key check, for runs that read its `rivals`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        as_of: datetime = DEFAULT_AS_OF,
        kept: Collection[str] = (),
        keep_candidates: bool = False,
    ):
        self.inputs = Inputs.of(spark, source)
        self.rules = self.inputs.rules
        self.kept = kept
        self.keep_candidates = keep_candidates
        self._as_of = as_of
        self.build_locks: dict[str, Lock] = {}

    @cached_property
    def as_of(self) -> datetime:
        """The resolved as-of timestamp of the marts."""
        return resolve_as_of(self._as_of)

    def prepare(self, *names: str) -> None:
        """Build the named marts in parallel."""
        run_in_parallel(
            self.inputs.spark, (partial(getattr, self, name) for name in names)
        )

    def has(self, name: str) -> bool:
        """Return whether a mart is supplied or already built, so accessing it needs no build."""
        return name in self.inputs.supplied or name in vars(self)

    def create_views(self, *names: str) -> None:
        """Register the named marts as temporary views for `spark.sql`."""
        self.prepare(*names)
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)

    @mart
    def registry(self) -> DataFrame:
        return self.inputs["market_registry"]

    @mart
    def operations(self) -> DataFrame:
        return self.inputs["jetton_operations"]

    @mart
    def wallets(self) -> DataFrame:
        return self.inputs["jetton_wallets"]

    @mart
    def wallet_tokens(self) -> DataFrame:
        """The wallet-to-token lookup table."""
        return transfers.wallet_tokens(self.wallets)

    @mart
    def chain(self) -> tuple[DataFrame, DataFrame]:
        """The on-chain messages and transactions."""
        return self.inputs["chain_messages"], self.inputs["chain_transactions"]

    @mart
    def watched_messages(self) -> DataFrame:
        """A superset of the messages for tokens, listed pools and the parser queue."""
        return self.chain[0]

    @mart
    def message_links(self) -> DataFrame:
        """The join keys between messages and transactions."""
        return walks.message_links(self.inputs["chain_messages"])

    # Transfers, swaps and trades

    @mart
    def transfers(self) -> DataFrame:
        """Successful transfers with their token."""
        return transfers.token_transfers(self.operations, self.wallet_tokens)

    @mart
    def pool_legs(self) -> DataFrame:
        """The transfers into and out of registered pools."""
        return materialize(
            swaps.extract_legs(self.operations, self.wallet_tokens, self.registry)
        )

    @mart
    def checked_swaps(self) -> KeyCheckResult:
        self.prepare("pool_legs", "message_links")
        return self.detect_swaps(self.pool_legs).swaps

    @mart
    def dex_swaps(self) -> DataFrame:
        """All swaps, one per message."""
        return self.checked_swaps.rows

    def detect_swaps(
        self, legs: DataFrame, followed: DataFrame | None = None
    ) -> swaps.SwapDetectionResult:
        """Detect swaps in materialized legs. Only a full build materializes `message_links`."""
        links = self.message_links if self.has("message_links") else self.chain[0]
        fee = self.rules.purchase_fee
        return swaps.detect_swaps(
            legs, links, *self.chain, self.registry, fee, followed, self.keep_candidates
        )

    def detect_since(
        self, start: datetime, followed: DataFrame | None = None
    ) -> swaps.SwapDetectionResult:
        """Run `detect_swaps` on traces with activity after `start`."""
        legs = swaps.extract_legs_since(
            self.operations, self.wallet_tokens, self.registry, start
        )
        return self.detect_swaps(materialize(legs), followed)

    def recent_swaps(self, lookback: timedelta) -> DataFrame:
        """Return swaps after `as_of - lookback`, including any later than `as_of`.

        Unless all swaps are already available, only traces overlapping that window are processed.
        """
        start = self.as_of - lookback
        if self.has("dex_swaps") or self.has("checked_swaps"):
            detected_swaps = self.dex_swaps
        else:
            detected_swaps = self.detect_since(start).swaps.rows
        return detected_swaps.filter(col("swap_time") > timestamp_lit(start))

    @mart
    def last_day_swaps(self) -> DataFrame:
        """Swaps from the last 24 hours."""
        return self.recent_swaps(DAY)

    @mart
    def direct_trades(self) -> DataFrame:
        """Swaps against TON, as buys and sells."""
        return trades.direct_trades(
            trades.explode_trade_sides(self.dex_swaps, self.registry)
        )

    @mart
    def last_day_sides(self) -> DataFrame:
        """The buy and sell sides of each swap in the last 24 hours."""
        return trades.explode_trade_sides(self.last_day_swaps, self.registry)

    @mart
    def last_prices(self) -> DataFrame:
        """Each token's price based on its most recent trades."""
        token_prices = prices.last_trade_prices(
            trades.direct_trades(self.last_day_sides),
            self.rules.recent_trades,
            self.rules.significant_volume,
        )
        return materialize(token_prices)

    @mart
    def last_day_trades(self) -> DataFrame:
        """Trades from the last 24 hours that can be valued in TON."""
        return trades.compute_trade_values(self.last_day_sides, self.last_prices)

    # Balances

    @mart
    def wallet_states(self) -> DataFrame:
        """The known state history of each wallet."""
        return balances.wallet_states(self.wallets, self.inputs["account_state"])

    @mart
    def latest_states(self) -> DataFrame:
        """Each wallet's latest state."""
        return materialize(balances.latest_states(self.wallet_states))

    @mart
    def postings(self) -> DataFrame:
        """Successful operations as signed balance changes."""
        return balances.postings(self.operations, self.wallet_tokens)

    @mart
    def rebuilt_balances(self) -> DataFrame:
        """Balances recomputed from the inputs, even if `jetton_balances` is supplied."""
        if self.has("postings"):
            return balances.compute_current_balances(self.latest_states, self.postings)
        postings = balances.get_postings_since(
            self.latest_states, self.operations, self.wallet_tokens
        )
        return balances.compute_current_balances(self.latest_states, postings)

    @mart
    def checked_balances(self) -> KeyCheckResult:
        return check_unique_key(self.rebuilt_balances, "wallet_address")

    @mart
    def jetton_balances(self) -> DataFrame:
        """Each wallet's current balance."""
        return self.rebuilt_balances

    # Exchanges and market data

    @mart
    def exchange_quotes(self) -> DataFrame:
        """The full quote history of all exchanges."""
        responses = self.inputs["http_responses"]
        builds = self.inputs["earlier_builds"]
        return materialize(tickers.parse_quotes(responses, self.registry, builds))

    @mart
    def latest_quotes(self) -> DataFrame:
        """Quotes from the latest poll of each exchange."""
        if self.has("exchange_quotes"):
            return tickers.latest_quotes(self.exchange_quotes)
        responses = self.inputs["http_responses"]
        builds = self.inputs["earlier_builds"]
        return tickers.parse_latest_quotes(responses, self.registry, builds)

    @mart
    def volume_ranks(self) -> DataFrame:
        """Traded tokens ranked by 24-hour volume."""
        self.prepare("last_day_trades", "latest_quotes")
        return market.volume_ranks(self.last_day_trades, self.latest_quotes)

    @mart
    def platform_volumes(self) -> DataFrame:
        """A snapshot of 24-hour volume by platform."""
        self.prepare("last_day_trades", "latest_quotes")
        return market.platform_volumes(
            self.last_day_trades, self.latest_quotes, self.as_of
        )

    @mart
    def top_jettons(self) -> DataFrame:
        """A snapshot of the top tokens. Owners are counted only for tokens that have a price."""
        self.prepare("volume_ranks", "jetton_balances")
        priced_tokens = self.last_prices.select("token")

        def filter_priced_tokens(df: DataFrame) -> DataFrame:
            return skew_join(
                df, priced_tokens.toDF("jetton_master"), ["jetton_master"], "left_semi"
            )

        priced_wallets, (_, transactions) = (
            filter_priced_tokens(self.wallet_tokens),
            self.chain,
        )
        inbound_messages = bloom_filter(
            self.watched_messages, priced_tokens.toDF("destination"), ["destination"]
        )
        inbound_messages = materialize(
            inbound_messages.select("destination", "out_tx_id")
        )
        source_txs = bloom_filter(
            transactions,
            inbound_messages.withColumnRenamed("out_tx_id", "tx_id"),
            ["tx_id"],
        )
        return market.build_top_tokens(
            self.volume_ranks,
            self.last_prices,
            self.inputs["jetton_master"],
            market.get_creation_times(
                priced_tokens.toDF("address"), inbound_messages, source_txs
            ),
            holders.count_holders(filter_priced_tokens(self.jetton_balances)),
            transfers.count_active_owners(self.operations, priced_wallets, self.as_of),
            self.as_of,
            self.rules.listed_above_volume,
            self.rules.listed_above_rank,
        )

    # Pools

    @mart
    def state_requests(self) -> DataFrame:
        """The pool states to submit to the executor."""
        states = self.inputs["account_state"]
        masters = self.inputs["jetton_master"]
        return readings.state_requests(states, masters, self.registry)

    @mart
    def pool_readings(self) -> DataFrame:
        """All reserves decoded from executor responses."""
        responses = self.inputs["http_responses"]
        executor_responses = readings.read_executor_answers(responses)
        states = bloom_filter(self.inputs["account_state"], responses, ["state_id"])
        return readings.pool_readings(
            readings.get_partial_readings(executor_responses, states)
        )

    @mart
    def received_tokens(self) -> DataFrame:
        """Inbound transfer counts per listed pool and token."""
        return reserves.received_tokens(
            self.operations, self.wallet_tokens, self.registry
        )

    @mart
    def pool_pairs(self) -> DataFrame:
        """The asset pair of each listed pool."""
        return materialize(
            reserves.infer_token_pairs(self.received_tokens, self.registry)
        )

    @mart
    def pool_coins(self) -> DataFrame:
        """The TON balance of each TON pool."""
        states, (_, transactions) = self.inputs["account_state"], self.chain
        return reserves.compute_coin_balances(
            self.pool_pairs, states, self.watched_messages, transactions
        )

    @mart
    def read_reserves(self) -> DataFrame:
        """The latest pool reserves reported by the executor."""
        return reserves.read_reserves(self.pool_readings, self.wallets)

    @mart
    def pool_wallet_balances(self) -> DataFrame:
        """All balances if already available, otherwise only those of listed pools' wallets."""
        if self.has("jetton_balances"):
            return self.jetton_balances
        pool_wallets = reserves.filter_pool_wallets(self.wallets, self.registry)
        states = self.inputs["account_state"]
        return balances.compute_balances_for_wallets(
            pool_wallets, states, self.operations, self.wallet_tokens
        )

    def check_reserves(self, every_wallet: bool = False) -> KeyCheckResult:
        """Compute all pool reserves. See `reserves.compute_chain_reserves` for `every_wallet`."""
        self.prepare("read_reserves", "pool_wallet_balances", "pool_coins")
        chain_reserves = reserves.compute_chain_reserves(
            self.pool_pairs, self.pool_wallet_balances, self.pool_coins, every_wallet
        )
        return reserves.combine_pool_reserves(
            self.read_reserves, chain_reserves, self.keep_candidates
        )

    @mart
    def checked_reserves(self) -> KeyCheckResult:
        return self.check_reserves()

    @mart
    def dex_pool_balances(self) -> DataFrame:
        """The current reserves of all pools."""
        return self.checked_reserves.rows

    @mart
    def pair_swap_counts(self) -> DataFrame:
        """The number of traces with a recent swap, per token pair."""
        return valuation.pair_swap_counts(
            self.recent_swaps(self.rules.liquidity_days * DAY)
        )

    @mart
    def pool_prices(self) -> DataFrame:
        """Token prices derived from the reserves of liquid pools."""
        self.prepare("dex_pool_balances", "pair_swap_counts")
        token_prices = valuation.compute_reserve_prices(
            self.dex_pool_balances,
            self.pair_swap_counts,
            self.registry,
            self.rules.liquid_swaps,
            self.rules.min_pricing_worth,
        )
        return materialize(token_prices)

    @mart
    def pool_values(self) -> DataFrame:
        """A snapshot of each pool's total value locked (TVL)."""
        return valuation.pool_values(
            self.dex_pool_balances, self.pool_prices, self.registry, self.as_of
        )

    # NFTs

    @mart
    def checked_nft_owners(self) -> KeyCheckResult:
        contracts = self.inputs["nft_contracts"]
        nft_transfers = self.inputs["nft_transfers"]
        states = self.inputs["account_state"]
        return nft.get_current_owners(
            contracts, nft_transfers, states, self.keep_candidates
        )

    @mart
    def nft_owners(self) -> DataFrame:
        """Each NFT's owner and asking price."""
        return self.checked_nft_owners.rows

    @mart
    def nft_deals(self) -> DataFrame:
        """All completed NFT sales."""
        listings = nft.sales(self.inputs["nft_contracts"])
        return materialize(
            nft.find_completed_deals(listings, self.inputs["nft_transfers"])
        )

    # Monitoring

    @mart
    def freshness(self) -> DataFrame:
        """The lag of each feed and the backlog of each queue."""
        self.prepare("latest_quotes", "last_day_swaps")
        _, transactions = self.chain
        return monitoring.freshness(
            quotes=self.latest_quotes,
            builds=self.inputs["earlier_builds"],
            swaps=(
                self.dex_swaps if self.last_day_swaps.isEmpty() else self.last_day_swaps
            ),
            transactions=transactions,
            operations=self.operations,
            messages=self.watched_messages,
            accounts=self.inputs["chain_accounts"],
            as_of=self.as_of,
        )
