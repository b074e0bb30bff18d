"""Match the two legs of token-for-token swaps.

An *in-leg* is a transfer into a pool and an *out-leg* is a transfer out of one. They form a *pair*
if they share trace, query, trader and platform, move different tokens, and the out-leg is later.
A pair is a swap if no other paired leg in the trace falls between the two or ties with the in-leg.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    when,
)

from ledgermart.functions.amounts import coalesce_zero
from ledgermart.relational.joins import tiled_join
from ledgermart.relational.running import Measure, Scan, scan_groups

TRACE_KEY = "originated_msg_id"

_PAIR_JOIN_KEYS = [TRACE_KEY, "query_id", "trader", "platform", "gate"]
_LEG_COLUMNS = ["created_lt", "msg_id", "transfer_time", "token", "amount"]


def filter_routing_legs(legs: DataFrame) -> DataFrame:
    """Filter to the pool legs that are eligible for pairing."""
    routing_legs = legs.filter(col("role").isin("in", "out"))
    return routing_legs.dropna(subset=[TRACE_KEY, "query_id", "platform"])


def find_leg_pairs(legs: DataFrame) -> DataFrame:
    """Return (platform, originated_msg_id, in_msg_id, out_msg_id) for every pair.

    Intended for inspecting traces. The output can be quadratic in the number of legs per trace, so
    nothing else depends on it.
    """
    keyed_legs = _with_opcode_join_key(legs)

    def select_legs(role: str) -> DataFrame:
        leg = struct("created_lt", "msg_id", "token").alias(f"{role}_leg")
        return keyed_legs.filter(col("role") == role).select(*_PAIR_JOIN_KEYS, leg)

    in_leg = col("in_leg")
    out_leg = col("out_leg")
    return (
        tiled_join(select_legs("in"), select_legs("out"), _PAIR_JOIN_KEYS)
        .filter(
            (in_leg.token != out_leg.token) & (in_leg.created_lt < out_leg.created_lt)
        )
        .select("platform", TRACE_KEY, in_leg.msg_id, out_leg.msg_id)
        .toDF("platform", TRACE_KEY, "in_msg_id", "out_msg_id")
    )


def find_paired_in_leg_ids(legs: DataFrame) -> DataFrame:
    """Return the `msg_id` of each paired in-leg without enumerating the pairs."""
    paired = scan_groups(_with_opcode_join_key(legs), [TRACE_KEY], _find_paired_legs)
    return paired.filter(col("role") == "in").select("msg_id").distinct()


def rank_paired_legs(legs: DataFrame) -> DataFrame:
    """Rank paired legs within each trace as `position`; ties share a rank and leave a gap."""

    def rank_legs(keyed_legs: DataFrame, scan: Scan) -> DataFrame:
        paired = (
            _find_paired_legs(keyed_legs, scan)
            .select(TRACE_KEY, "msg_id", "created_lt")
            .distinct()
        )
        counted = _with_preceding_leg_aggregates(
            paired, scan, asks=lit(True), earlier=(F.sum, lit(1))
        )
        return counted.select(
            *paired.columns, (coalesce_zero("earlier") + 1).alias("position")
        )

    return scan_groups(_with_opcode_join_key(legs), [TRACE_KEY], rank_legs)


def find_adjacent_pairs(legs: DataFrame) -> DataFrame:
    """Return the pairs that are swaps, as in-leg columns plus out_msg_id, out_token and out_amount.

    An out-leg's only candidate is the last paired in-leg before it, so three ordered scans find
    every swap without enumerating the pairs.
    """

    def match_legs(keyed_legs: DataFrame, scan: Scan) -> DataFrame:
        out_legs = _with_preceding_leg_aggregates(
            _find_paired_legs(keyed_legs, scan),
            scan,
            asks=(col("role") == "out") & (col("token") != col("candidate.token")),
            highest_of_last=(F.max, struct("created_lt", "msg_id")),
            lowest_of_last=(F.min, struct(-col("created_lt"), "msg_id")),
        )
        return (
            out_legs.filter(col("candidate.msg_id") == col("highest_of_last.msg_id"))
            .filter(col("candidate.msg_id") == col("lowest_of_last.msg_id"))
            .select(
                TRACE_KEY,
                "platform",
                "trader",
                "candidate.*",
                *(
                    col(name).alias(f"out_{name}")
                    for name in ("msg_id", "token", "amount")
                ),
            )
        )

    return scan_groups(_with_opcode_join_key(legs), [TRACE_KEY], match_legs)


def _with_opcode_join_key(legs: DataFrame) -> DataFrame:
    """Return routing legs with a `gate` join key that turns wildcard matching into an equi-join.

    The paying pool's registry opcode must be null or match the in-leg's. An out-leg is therefore
    keyed by its registry opcode, and an in-leg by both its own opcode and the "open" wildcard.
    """

    def build_opcode_key(opcode_column: str) -> Column:
        return coalesce(col(opcode_column).cast("string"), lit("open"))

    keys = when(col("role") == "out", array(build_opcode_key("pool_op"))).otherwise(
        array_distinct(array(build_opcode_key("sub_op"), lit("open")))
    )
    return (
        filter_routing_legs(legs)
        .withColumn("gate", explode(keys))
        .select(*_PAIR_JOIN_KEYS, "role", *_LEG_COLUMNS)
    )


def _find_paired_legs(gated: DataFrame, scan: Scan) -> DataFrame:
    """Return the paired legs, each with the last preceding paired in-leg as `candidate`.

    A leg has a counterpart with a different token unless the minimum and maximum counterpart tokens
    both equal its own. Time ties are ordered so that neither role is in the other's window frame.
    """
    is_in_leg = col("role") == "in"
    token = col("token")
    has_other_token = (col("least") != token) | (col("greatest") != token)

    def build_token_bounds(is_counterpart: Column) -> dict[str, Measure]:
        counterpart_token = when(is_counterpart, token)
        return {
            "least": (F.min, counterpart_token),
            "greatest": (F.max, counterpart_token),
        }

    reverse_order = [desc("created_lt"), asc("role"), "msg_id"]
    forward_order = [asc("created_lt"), desc("role"), "msg_id"]
    candidates = scan(
        gated, _PAIR_JOIN_KEYS, reverse_order, **build_token_bounds(~is_in_leg)
    ).filter(~is_in_leg | has_other_token)
    return scan(
        candidates.select(*gated.columns),
        _PAIR_JOIN_KEYS,
        forward_order,
        **build_token_bounds(is_in_leg),
        candidate=(F.max, when(is_in_leg, struct(*_LEG_COLUMNS))),
    ).filter(is_in_leg | has_other_token)


def _with_preceding_leg_aggregates(
    legs: DataFrame, scan: Scan, asks: Column, **measures: Measure
) -> DataFrame:
    """Return legs matching the `asks` predicate, with aggregates over the trace's strictly earlier legs.

    Each match gets a probe row that sorts before all legs with the same time and is not aggregated.
    """
    is_probe = explode(when(asks, lit([True, False])).otherwise(lit([False])))
    masked_measures = {
        name: (aggregate, when(~col("is_question"), value))
        for name, (aggregate, value) in measures.items()
    }
    order = ["created_lt", desc("is_question"), "msg_id"]
    legs_with_probes = legs.withColumn("is_question", is_probe)
    return scan(legs_with_probes, [TRACE_KEY], order, **masked_measures).filter(
        "is_question"
    )
