"""Synthetic input tables with a high density of edge cases.

Values are drawn from small sets of owners, tokens, timestamps and amounts, so ties, boundary values,
nulls and conflicting keys occur frequently. The malformed JSON and base64 are also synthetic.
"""

import base64
import json
from collections import defaultdict
from datetime import UTC, datetime
from itertools import count, product
from random import Random

from ledgermart.constants import DEFAULT_AS_OF, NANO
from ledgermart.sources.schemas import STAGING_TABLES
from tests.support import Record

NOW = int(DEFAULT_AS_OF.timestamp())
HOUR, DAY = 3600, 86400

USERS = ["ann", "Ann", "bob", "cy", "dee", "éva"]
TOKENS = ["wrapped", "zed", "zz", "Zed", "ünï"]
ROUTERS = ["router", "vault", "twin"]
COIN_POOLS = ["coin1", "coin2"]
OWNERS = USERS + ROUTERS + COIN_POOLS

# Offsets in seconds before NOW, at and around the boundaries of the marts' time windows.
AGES_SECONDS = [
    -5,
    0,
    1,
    600,
    601,
    1200,
    HOUR,
    HOUR + 1,
    DAY - 1,
    DAY,
    DAY + 1,
    2 * DAY,
    9 * DAY,
]
AGES_SECONDS += [30 * DAY - 1, 30 * DAY, 33 * DAY]
AMOUNTS = [
    0,
    19,
    20,
    21,
    NANO // 2,
    NANO // 2 - 1,
    95 * NANO,
    100 * NANO,
    100 * NANO + 1,
]

# Use a narrow range of logical times to make ties frequent.
LOGICAL_TIMES = range(2**20 - 4, 2**20 + 4)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate the rows of every input table, keyed by table name."""
    gen = _TableGenerator(seed)
    for step in (gen.registry, gen.tokens, gen.wallets, gen.traffic, gen.nfts):
        step()
    for step in (
        gen.exchange_answers,
        gen.executor_answers,
        gen.builds,
        gen.sure_faults,
    ):
        step()
    for name in ("jetton_operations", "nft_transfers", "http_responses"):
        gen.tables[name] += gen.sample(gen.tables[name], len(gen.tables[name]) // 10)
    for rows in gen.tables.values():
        gen.shuffle(rows)
    gen.staged_rows()
    return dict(gen.tables)


def seconds_ago(seconds: float) -> datetime:
    return datetime.fromtimestamp(NOW - seconds, UTC)


class _TableGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tables = defaultdict(list)
        self._ids = count(1)

    def new_id(self) -> int:
        """Return a unique ID that is uncorrelated with time."""
        return next(self._ids) * 7919 % 1_000_003

    def mostly(self, default, *rare_values):
        return self.choice(rare_values or [None]) if self.random() < 0.08 else default

    def add(self, table: str, **row) -> Record:
        self.tables[table].append(row)
        return row

    def enter(self, kind: str, **fields) -> None:
        self.add("market_registry", entry_id=self.new_id(), kind=kind, **fields)

    def state(self, address: str) -> int:
        """Generate an account state and return its ID. The row is occasionally omitted."""
        state_id = self.new_id()
        if self.mostly(True):
            self.add(
                "account_state",
                state_id=state_id,
                address=address,
                check_time=NOW - self.choice(AGES_SECONDS),
                last_tx_lt=self.choice(LOGICAL_TIMES),
                balance=self.choice([0, 5000 * NANO + NANO // 4, 9000 * NANO]),
                code=self.mostly("Y29kZQ=="),
                data=self.mostly("ZGF0YQ=="),
            )
        return state_id

    def message(
        self, source, destination, out_tx_id, msg_id=None, op=None
    ) -> int | None:
        """Add a message and return the ID of its consuming transaction, which may be missing."""
        in_tx_id = self.mostly(self.new_id(), None, out_tx_id)
        self.add(
            "chain_messages",
            msg_id=msg_id or self.new_id(),
            source=source,
            destination=destination,
            op=op,
            value=self.choice(AMOUNTS),
            created_lt=0,
            in_tx_id=in_tx_id,
            out_tx_id=out_tx_id,
            parse_pending=self.random() < 0.5,
        )
        if in_tx_id not in (None, out_tx_id) and self.mostly(True):
            self.add(
                "chain_transactions",
                tx_id=in_tx_id,
                utime=NOW - self.choice(AGES_SECONDS),
                lt=self.choice(LOGICAL_TIMES),
                fee=self.randrange(1000),
                action_result_code=self.mostly(0, None, 37),
                compute_exit_code=self.mostly(0, None, 9),
            )
        return in_tx_id

    def operation(self, trace_id, source, destination, token, kind="transfer") -> int:
        age = self.choice(AGES_SECONDS)
        row = self.add(
            "jetton_operations",
            msg_id=self.new_id(),
            kind=kind,
            originated_msg_id=self.mostly(trace_id),
            query_id=self.mostly(0, 1, None),
            created_lt=self.choice(LOGICAL_TIMES) + (3 if source in ROUTERS else 0),
            utime=NOW - age,
            successful=self.mostly(True, False, None),
            wallet=self.mostly(f"{source}:{token}", "unknown"),
            source_owner=self.mostly(source, source, None),
            destination_owner=self.mostly(destination, source, None),
            amount=self.choice(AMOUNTS) * (10**15 if token == "Zed" else 1),
            sub_op=self.mostly(7, 8, None),
            parsed_at=seconds_ago(age - self.choice([0, 1800, 1800.5, 3 * DAY])),
        )
        return row["msg_id"]

    def registry(self) -> None:
        pools = [
            ("dex_alder", "router", ("in", "out"), (7, None)),
            ("dex_birch", "vault", ("in", "out"), (7, 7, 8)),
            ("dex_birch", "twin", ("in", "out"), (None,)),
            ("dex_cedar", "twin", ("in", "out"), (8,)),
            (None, "router", ("in", None), (7,)),
            ("dex_elm", "coin1", ("token2ton", "ton2token"), (7, None)),
            ("dex_fir", "coin1", ("token2ton",), (8,)),
            (None, "coin2", ("token2ton", "ton2token"), (7, 8)),
            ("dex_birch", None, ("in",), (None,)),
        ]
        for platform, address, pool_types, sub_ops in pools:
            for pool_type, sub_op in product(pool_types, sub_ops):
                self.enter(
                    "dex_pool",
                    platform=platform,
                    address=address,
                    type=pool_type,
                    sub_op=sub_op,
                )
        lp_addresses = {
            "ton2token": COIN_POOLS,
            "token2token": ["router", "twin", None],
            None: ["twin"],
        }
        for pool_type, addresses in lp_addresses.items():
            for address in addresses:
                self.enter(
                    "lp",
                    platform=self.mostly("dex_elm"),
                    address=address,
                    type=pool_type,
                )
        for address in ("wrapped", "wrapped", None):
            self.enter("ton_alias", address=address)
        for kind, address in [
            ("lp_admin", "admin"),
            ("usd_token", "zz"),
            ("usd_token", None),
        ]:
            self.enter(kind, address=address)
        for exchange, name in product(("cex_pairs", "cex_cross", "cex_spot"), "AABCD"):
            self.enter(
                "cex_pair",
                platform=exchange,
                pair_name=self.mostly(name, None, "TONUSDT"),
                address=self.mostly(self.choice(TOKENS)),
                symbol=self.mostly(name),
                token_position=self.choice([0, 1, None]),
                price_multiplier=self.choice([None, 1.0, 0.001]),
            )

    def tokens(self) -> None:
        symbols = [
            None,
            "",
            "?!",
            "USD",
            "usd ",
            "ＵＳＤ",
            "U\u200bSD",
            "ÜSD",
            "U\u0308SD",
            "①",
            "1",
        ]
        images = [
            b"\x89PNG\r\n",
            b"\xff\xd8\xff",
            b"GIF89a!",
            b"<svg/>",
            b"\x89PN",
            b"x" * 99,
        ]
        encoded_images = [base64.encodebytes(image).decode() for image in images]
        encoded_images += ["QUJD=", "QQ=", "Q===", "QQ==QQ==", " QUJD", "\r\n", "QU-_"]
        urls = [
            None,
            "",
            " ",
            "logo.png",
            "ipfs://cid",
            "IPFS://Cid",
            "ipfs://",
            "ipfs://cid/x",
        ]
        for address in [*TOKENS, *TOKENS[:2], *(f"lp{i % 25}" for i in range(40))]:
            self.add(
                "jetton_master",
                state_id=self.new_id(),
                address=address,
                symbol=self.choice(symbols),
                decimals=self.choice([None, 0, 6, 9, 18]),
                name=self.choice(
                    ["LP Token for x\n", "LP Token for", "lp token for x", None]
                ),
                admin_address=self.choice(["admin", "admin", "Admin", None]),
                image=self.choice(urls),
                image_data=self.choice([None, "", self.choice(encoded_images)]),
            )
            self.message("ann", address, self.message(None, "ann", None))

    def wallets(self) -> None:
        for owner, token in product(OWNERS, TOKENS):
            for suffix in self.mostly([""], ["", "'"]) * self.choice([1, 1, 2, 4]):
                address = f"{owner}:{token}{suffix}"
                self.add(
                    "jetton_wallets",
                    state_id=self.state(address),
                    address=address,
                    owner=self.mostly(owner, owner, None),
                    jetton_master=self.mostly(token, token, token, None, "stray"),
                    balance=self.choice(
                        [0, 20, 9000 * NANO, 9000 * NANO, 20000 * NANO]
                    ),
                )
        for address in [*OWNERS, "lp1", "lp2", "lp3"]:
            self.add(
                "chain_accounts",
                address=address,
                last_check_time=self.choice([None, seconds_ago(9)]),
            )

    def traffic(self) -> None:
        for _ in range(1500):
            trace_id = self.new_id()
            user = self.choice(USERS)
            router = self.choice(ROUTERS)
            for _ in range(self.choice([1, 1, 1, 2, 4])):
                pair = self.choice([TOKENS[:2], TOKENS[1:3], self.choices(TOKENS, k=2)])
                src_token, dst_token = self.sample(pair, 2)
                self.operation(trace_id, user, router, src_token)
                self.operation(trace_id, self.mostly(router, *ROUTERS), user, dst_token)
        for _ in range(120):
            user = self.choice(USERS)
            pool = self.choice(COIN_POOLS)
            token = self.choice(TOKENS)
            tx_id = self.message(
                user, None, None, self.operation(self.new_id(), user, pool, token)
            )
            for _ in range(self.mostly(2, 1, 3)):
                tx_id = self.message(None, pool, tx_id)
            for receiver in self.mostly([user], [user, user], ["cy"], [user, None]):
                self.message(pool, receiver, tx_id)

            payment_tx_id = self.message(
                self.mostly(user, "cy"), pool, None, op=self.mostly(7, 8, None)
            )
            self.message(
                pool,
                None,
                payment_tx_id,
                self.operation(self.new_id(), pool, user, token),
            )
        for _ in range(150):
            kind = self.choice(["transfer", "transfer", "mint", "burn", "other"])
            self.operation(
                self.new_id(), *self.choices(USERS, k=2), self.choice(TOKENS), kind
            )

    def nfts(self) -> None:
        items = [f"item{i}" for i in range(25)]
        sales = [f"sale{i}" for i in range(12)]
        for address in self.choices(items + sales, k=70):
            kind = self.mostly(address[:4], "item", "sale")
            self.add(
                "nft_contracts",
                state_id=self.state(address),
                kind=kind,
                address=address,
                owner=self.mostly(self.choice(USERS), None, *sales[:2]),
                collection=self.choice(["cats", "cats", "dogs", None]),
                price=self.choice([None, 0, 5, 5, 7, 10**20, 10**20 + 1]),
            )
        for _ in range(260):
            self.add(
                "nft_transfers",
                msg_id=self.new_id(),
                nft_item=self.choice(items),
                current_owner=self.choice([*USERS, *sales, None]),
                new_owner=self.choice([*USERS, *USERS, *sales[:5], None]),
                created_lt=self.choice(LOGICAL_TIMES),
                utime=NOW - self.choice(AGES_SECONDS),
                successful=self.choice([True, True, True, False, None]),
                parsed_at=seconds_ago(0),
            )

    def answer(
        self, source: str, age: float, request: str, payload, state_id=None
    ) -> None:
        body = json.dumps(payload, indent=self.choice([None, 1]))
        self.add(
            "http_responses",
            response_id=self.new_id(),
            source=source,
            fetch_time=seconds_ago(age),
            request=request,
            state_id=state_id,
            body=self.mostly(
                body, None, "", body[:-1], body + "x", f"{body},{body}", "<p>", "[]"
            ),
        )

    def exchange_answers(self) -> None:
        def random_number():
            return self.mostly(
                self.choice([0, 0.5, 1, 2.5, 3.5, 1e6]), None, "2.5", True, [1]
            )

        def random_decimal():
            valid_value = self.choice(["0", "2", "5", "7", "1.2e+06", 3.5, ".5"])
            return self.mostly(valid_value, None, "", "n/a", "NaN", "1e999", "2d", True)

        for age in [-1, 0, 400, 800.5, 1800, HOUR, DAY, 2 * DAY, 40 * DAY] * 2:
            metrics = ("buyPrice", "sellPrice", "quoteVolume24h", "mainVolume24h")
            names = self.choices(["A", "B", "C", "D", "a", "A ", 5, None], k=8)
            pairs = [
                {"name": name, **{key: random_number() for key in metrics}}
                for name in names
            ]
            payload = {
                "success": self.mostly(True, "true", False),
                "data": [None, 3, *pairs],
            }
            self.answer("cex_pairs", age, "page", payload)
            for name in ["A", "B", "C", "X", "TONUSDT"]:
                self.answer(
                    "cex_cross",
                    age,
                    name,
                    {"lastPrice": random_decimal(), "quoteVolume": random_decimal()},
                )
                self.answer(
                    "cex_spot",
                    age,
                    name,
                    [{"last": random_decimal(), "quote_volume": random_decimal()}, {}],
                )

    def executor_answers(self) -> None:
        def random_reserve():
            valid_value = self.choice(
                [50 * NANO, 100 * NANO, 777 * NANO + NANO // 4, 10**14 + 1]
            )
            return self.mostly(valid_value, 0, -1, "12", 5.0, None)

        for address in [*COIN_POOLS, "vault", "twin"] * 3:
            self.state(address)
        for address in [f"lp{i % 20}" for i in range(60)] + ["twin"]:
            pair = [self.mostly(token, None, 3) for token in self.sample(TOKENS, 2)]
            wallets = [f"router:{token}" for token in pair]
            results = {
                "get_pool_data": [
                    random_reserve(),
                    random_reserve(),
                    *wallets,
                    *[0] * self.mostly(6, 5, 7),
                ],
                "get_token_roots": [*pair, None],
                "get_balances": ["unused", random_reserve(), random_reserve()],
                "get_other": [1, 2, 3],
            }
            state_id = self.state(address)
            methods = list(results)
            for method in (methods[:1] if address[-1] in "01234" else methods[1:]) * 2:
                payload = {"exit_code": 0, "result": results[method]}
                self.answer("executor", 0, method, payload, self.mostly(state_id))

    def builds(self) -> None:
        ages = [1799.5, HOUR, HOUR + 0.25, DAY, DAY + 1, 7 * DAY - 1, 7 * DAY, 8 * DAY]
        addresses = [*TOKENS, *(f"lp{i}" for i in range(9)), None]
        metric_values = [
            None,
            0,
            2,
            200,
            201,
            203,
            300,
            301,
            905,
            1000,
            1001,
            1095,
            2000,
            2190,
        ]
        for mart, age in product(("top_jettons", "platform_volume", "tvl"), ages):
            for address in self.choices(addresses, k=30):
                self.add(
                    "earlier_builds",
                    row_id=self.new_id(),
                    mart=mart,
                    build_time=seconds_ago(age),
                    address=address,
                    platform=self.choice(["dex_elm", None]),
                    symbol=self.mostly("S{0}%s"),
                    price=self.choice([None, 0.0, 0.5, 2.0, 2.01]),
                    market_volume_ton=self.choice(metric_values),
                    active_owners_24=self.choice(metric_values),
                    total_holders=self.choice(metric_values),
                    symbol_a=self.mostly("A"),
                    symbol_b=self.mostly("B"),
                    tvl_ton=self.choice(metric_values),
                )

    def sure_faults(self) -> None:
        """Add error cases that random sampling may miss: a pool on two platforms and invalid polls."""
        state = {"check_time": NOW, "last_tx_lt": 0, "balance": 0}
        self.add("account_state", state_id=0, address="two-faced", **state)
        self.add(
            "jetton_wallets",
            state_id=-1,
            address="purse",
            jetton_master="zz",
            balance=0,
        )
        responses = [
            (
                "executor",
                "get_pool_data",
                {"result": [1, 2, "purse", "purse", *[0] * 6]},
            ),
            ("executor", "get_token_roots", {"result": ["zz", "zed", ""]}),
            ("executor", "get_balances", {"result": [0, 1, 2]}),
            ("cex_pairs", "page", {"success": "true", "data": [{"name": "E"}]}),
            ("cex_pairs", "page", {"success": True, "data": {"name": "E"}}),
        ]
        for source, request, payload in responses:
            metadata = {
                "source": source,
                "fetch_time": seconds_ago(DAY),
                "request": request,
                "state_id": 0,
            }
            body = json.dumps(payload)
            self.add("http_responses", response_id=self.new_id(), body=body, **metadata)

    def staged_rows(self) -> None:
        """Stage modified copies of target rows, with a mix of new and existing keys."""
        updates_by_table = {
            "chain_messages": ("msg_id", {"value": 1}),
            "nft_transfers": ("msg_id", {"new_owner": "sale0"}),
            "market_registry": ("entry_id", {"platform": None}),
        }
        for target, (key, updates) in updates_by_table.items():
            for row in self.tables[target][::4]:
                row_id = self.choice([row[key], self.new_id()])
                self.add(STAGING_TABLES[target], **(row | updates | {key: row_id}))
