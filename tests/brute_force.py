"""Brute-force reference implementations for results that have no SQL reference.

Each takes the `SqlReference` for an input folder and returns the exact expected rows.
"""

import unicodedata
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping

from ledgermart.sources.schemas import STAGING_TABLES
from tests.support import SqlReference, Record, to_records


def read_table_rows(reference: SqlReference, table: str) -> list[Record]:
    return to_records(reference.connection.table(table).to_arrow_table())


def group_rows(rows: Iterable[Record], *keys: str) -> dict[tuple, list[Record]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def find_reachable(start: Hashable, adjacency: Mapping[Hashable, set]) -> set:
    visited, stack = {start}, [start]
    while stack:
        unvisited = adjacency.get(stack.pop(), set()) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def build_adjacency(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def mutually_reachable(edges: list[tuple]) -> set[frozenset]:
    """Return the strongly connected components with at least two nodes."""
    forward = build_adjacency(edges)
    backward = build_adjacency((dst, src) for src, dst in edges)
    components, assigned = set(), set()
    for node in forward:
        if node not in assigned:
            component = frozenset(
                find_reachable(node, forward) & find_reachable(node, backward)
            )
            components.add(component)
            assigned |= component
    return {component for component in components if len(component) > 1}


def filter_peer_transfers(reference: SqlReference) -> list[tuple[str, str, str]]:
    excluded = {
        row["address"] for row in read_table_rows(reference, "market_registry")
    } | {None}
    return [
        (row["jetton_master"], row["source_owner"], row["destination_owner"])
        for row in reference["token_transfers"]
        if len({row["source_owner"], row["destination_owner"]} - excluded) == 2
    ]


def message_traces(reference: SqlReference) -> list[Record]:
    messages = sorted(
        read_table_rows(reference, "chain_messages"), key=lambda row: -row["msg_id"]
    )
    inbound_by_tx = {
        row["in_tx_id"]: row for row in messages if row["in_tx_id"] is not None
    }
    traces = []
    for message in messages:
        root, path = message, set()
        while root["out_tx_id"] in inbound_by_tx and root["msg_id"] not in path:
            path.add(root["msg_id"])
            root = inbound_by_tx[root["out_tx_id"]]
        trace = {
            "root_msg_id": root["msg_id"],
            "depth": len(path),
            "from_outside": root["out_tx_id"] is None,
        }
        if root["msg_id"] in path:
            trace = dict.fromkeys(trace)
        traces.append({"msg_id": message["msg_id"], **trace})
    return traces


def token_owner_clusters(reference: SqlReference) -> list[Record]:
    edges = [
        ((token, sender), (token, receiver))
        for token, sender, receiver in filter_peer_transfers(reference)
    ]
    rows = []
    for cluster in mutually_reachable(edges + [(dst, src) for src, dst in edges]):
        cluster_fields = {"cluster_id": min(cluster)[1], "cluster_size": len(cluster)}
        rows += [
            {"token": token, "owner": owner, **cluster_fields}
            for token, owner in cluster
        ]
    return rows


def owner_influence(reference: SqlReference) -> list[Record]:
    edges = [
        (sender, receiver) for _, sender, receiver in filter_peer_transfers(reference)
    ]
    return [
        {"owner": owner, "score": score}
        for owner, score in page_rank(edges, 20).items()
    ]


def page_rank(edges: list[tuple], passes: int) -> dict[Hashable, float]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(passes):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        inflow = Counter()
        for src, dst in edges:
            inflow[dst] += scores[src] / out_degree[src]
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (inflow[n] + dangling_mass / len(nodes))
            for n in nodes
        }
    return scores


def nft_trading_rings(reference: SqlReference) -> list[Record]:
    deals, rows = reference["nft_deals"], []
    for ring in mutually_reachable([(deal["seller"], deal["buyer"]) for deal in deals]):
        ring_deals = [deal for deal in deals if {deal["seller"], deal["buyer"]} <= ring]
        ring_fields = {
            "ring_id": min(ring),
            "ring_size": len(ring),
            "ring_deals": len(ring_deals),
            "ring_volume_nano": sum(deal["price"] or 0 for deal in ring_deals),
        }
        rows += [{"account": account, **ring_fields} for account in ring]
    return rows


def token_price_propagation(reference: SqlReference) -> list[Record]:
    frontier = {row["token"]: 1.0 for row in reference["coin_tokens"]}
    priced_tokens, rows, hops = set(frontier), [], 0
    while frontier:
        pools_by_token, hops = defaultdict(list), hops + 1
        for pool in reference["dex_pool_balances"]:
            for known_side, other_side in ("ab", "ba"):
                liquidity = pool[f"balance_{known_side}"] * frontier.get(
                    pool[f"jetton_{known_side}"], 0
                )
                if (
                    liquidity > 1e11
                    and pool[f"jetton_{other_side}"] not in priced_tokens
                ):
                    pools_by_token[pool[f"jetton_{other_side}"]].append(
                        (liquidity, pool[f"balance_{other_side}"])
                    )
        frontier = {}
        for token, pools in pools_by_token.items():
            liquidity, units = map(sum, zip(*pools))
            frontier[token] = liquidity / units
            price_fields = {
                "hops": hops,
                "price_raw": liquidity / units,
                "pools_used": len(pools),
            }
            rows.append({"token": token, **price_fields})
        priced_tokens |= set(frontier)
    return rows


def lookalike_token_symbols(reference: SqlReference) -> list[Record]:
    transfer_counts = Counter(
        row["jetton_master"] for row in reference["token_transfers"]
    )
    tokens = []
    for token in reference["current_tokens"]:
        normalized = unicodedata.normalize("NFKC", token["symbol"] or "").lower()
        tokens.append(
            {
                "address": token["address"],
                "symbol": token["symbol"],
                "folded": "".join(filter(str.isalnum, normalized)),
                "transfers": transfer_counts[token["address"]],
            }
        )
    rows = []
    for (symbol_key,), lookalikes in group_rows(tokens, "folded").items():
        if symbol_key and len(lookalikes) > 1:
            _, leader = min(
                (-token["transfers"], token["address"]) for token in lookalikes
            )
            rows += [{**token, "leader": leader} for token in lookalikes]
    return rows


def trader_realized_gains(reference: SqlReference) -> list[Record]:
    return compute_fifo_gains(reference["direct_trades"])


def compute_fifo_gains(trades: Iterable[Record]) -> list[Record]:
    valid_trades = [
        trade for trade in trades if min(trade["amount_token"], trade["amount_ton"]) > 0
    ]
    valid_trades.sort(key=lambda trade: (trade["swap_time"], trade["msg_id"]))
    rows = []
    for (owner, token), history in group_rows(
        valid_trades, "swap_owner", "token"
    ).items():
        lots = deque()
        row = {
            "matched_units": 0,
            "unmatched_units": 0,
            "cost_nano": 0.0,
            "proceeds_nano": 0.0,
        }
        for trade in history:
            units, price = (
                trade["amount_token"],
                trade["amount_ton"] / trade["amount_token"],
            )
            if trade["direction"] == "buy":
                lots.append((units, price))
                continue
            while units and lots:
                lot_units, unit_cost = lots.popleft()
                matched_units = min(units, lot_units)
                if matched_units < lot_units:
                    lots.appendleft((lot_units - matched_units, unit_cost))
                units -= matched_units
                row["matched_units"] += matched_units
                row["cost_nano"] += matched_units * unit_cost
                row["proceeds_nano"] += matched_units * price
            row["unmatched_units"] += units
        open_units = sum(units for units, _ in lots)
        rows.append(
            {"swap_owner": owner, "token": token, "open_units": open_units, **row}
        )
    return rows


def key_conflict_report(reference: SqlReference) -> list[Record]:
    def str_or_none(value) -> str | None:
        return None if value is None else str(value)

    merged_reference = SqlReference(reference.folder)
    report = []
    for target, staging in STAGING_TABLES.items():
        key = merged_reference.connection.table(target).columns[0]
        new_rows_sql = f"FROM {staging} ANTI JOIN {target} USING ({key})"
        merged_reference.connection.sql(f"INSERT INTO {target} BY NAME {new_rows_sql}")
    for mart, candidates in {
        "dex_swaps": "swap_candidates",
        "dex_pool_balances": "reserve_candidates",
        "nft_marts_job": "nft_owner_candidates",
    }.items():
        key, *value_columns = merged_reference.table(candidates).column_names
        for versions in group_rows(merged_reference[candidates], key).values():
            differing = [
                name
                for name in value_columns
                if len({row[name] for row in versions}) > 1
            ]
            versions.sort(
                key=lambda row: [
                    (row[name] is not None, row[name]) for name in differing
                ]
            )
            report += [
                {
                    "mart": mart,
                    "conflict_key": str(row[key]),
                    "version_no": version_no,
                    "versions": len(versions),
                    "differing_columns": differing,
                    "differing_values": [str_or_none(row[name]) for name in differing],
                }
                for version_no, row in enumerate(versions, 1)
                if differing
            ]
    return report
