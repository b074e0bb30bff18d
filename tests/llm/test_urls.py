"""Test URL rules against SQL and hand-written cases, and the tree model on held-out URLs.

All URLs are synthetic.
"""

import math
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgermart.llm.definitions import URL_RULE_MATCHES
from ledgermart.llm.queries import URL_RULES, read_table, url_verdicts
from ledgermart.llm.urls import (
    extract_host,
    classify_urls,
    extract_lexical_features,
    extract_path,
)
from tests.llm.support import generate_words, with_conflicting_columns, write_tables
from tests.support import make_df, to_records, get_sample_folder, to_sorted_tuples

# Maps each URL to its expected (host, path, matching rule).
CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.com/en/": ("", "", None),
    "http://example.com": ("example.com", "", None),
    "http://example.com?q=/en/": ("example.com", "", None),
    "HTTP://A.Example.COM/en/x?y#z": ("a.example.com", "/en/x", "example.com/en/"),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://anexample.com/en/": ("anexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "x://net/es/#http://a.com/": ("net", "/es/", "net/es/"),
    "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None),
    "http://a.org/" + "long/" * 20_000: ("a.org", "/" + "long/" * 20_000, None),
}


def test_applies_matching_rules_and_falls_back_to_model(spark, tmp_path):
    edge_cases_df = make_df(
        spark, "page_id bigint, url string", zip(range(-len(CASES), 0), CASES)
    )
    pages_df = (
        read_table(spark, get_sample_folder("sf0.01"), "pages")
        .select(*edge_cases_df.columns)
        .union(edge_cases_df)
    )
    rows = to_sorted_tuples(
        url_verdicts(
            spark, write_tables(tmp_path, pages=with_conflicting_columns(pages_df))
        )
    )
    assert [row[1:4] for row in rows[: len(CASES)]] == list(CASES.values())

    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    expected = sorted(connection.sql(URL_RULE_MATCHES).fetchall())
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    for (*_, verdict, score), (*_, rule_verdict) in zip(rows, expected):
        assert verdict == (rule_verdict or ("block" if score >= 0.5 else "allow"))


def test_model_learns_lexical_patterns_and_blocked_suffixes(spread_out):
    rng = Random(1)

    def generate_url(kind: int) -> str:
        name, page = generate_words(rng, 2)
        if kind == 1:
            host = f"{name}-{rng.randrange(10**6)}.test"
            return f"http://{host}/{page}?id={rng.getrandbits(60)}&r=1"
        return f"http://{name}.{'evil' if kind == 2 else 'good'}.test/{page}"

    kinds = rng.choices([0, 0, 1, 2], k=800)
    train_df = make_df(
        spread_out,
        "url string, blocked boolean",
        [(generate_url(k), k > 0) for k in kinds],
    )
    test_df = make_df(
        spread_out,
        "page_id bigint, url string",
        enumerate(map(generate_url, kinds[:200])),
    )
    predictions = to_sorted_tuples(
        classify_urls(test_df.union(test_df), [], train_df), "page_id", "verdict"
    )
    assert len(predictions) == 400
    assert (
        np.mean(
            [
                (verdict == "block") == (kinds[page_id] > 0)
                for page_id, verdict in predictions
            ]
        )
        > 0.98
    )


def test_allows_unmatched_urls_without_training_data(spark):
    pages_df = make_df(spark, "page_id bigint, url string", [(None, "http://a.org/")])
    assert to_sorted_tuples(classify_urls(pages_df, URL_RULES)) == [
        (None, "a.org", "/", None, "allow", 0)
    ]


def test_lexical_features_match_hand_computed_values(spark):
    url = "http://a-1.bb.io/x/y2.html?p=1&q#f?"
    url_col = lit(url)
    features = extract_lexical_features(
        url_col, extract_host(url_col), extract_path(url_col)
    )
    (actual,) = to_records(spark.range(1).withColumns(features).drop("id"))

    def entropy(text: str) -> float:
        return sum(
            math.log2(len(text) / text.count(character)) for character in text
        ) / len(text)

    lengths = {"length": 35, "host_length": 9, "path_length": 10, "query_length": 5}
    counts = {"host_labels": 3, "host_hyphens": 1, "depth": 2, "parameters": 2}
    affix_lengths = {"first_label_length": 3, "extension_length": 4}
    digit_shares = {"digit_share": 3 / 35, "host_digit_share": 1 / 9}
    entropies = {"entropy": entropy(url), "host_entropy": entropy("a-1.bb.io")}
    assert actual == pytest.approx(
        lengths | counts | affix_lengths | digit_shares | entropies
    )
