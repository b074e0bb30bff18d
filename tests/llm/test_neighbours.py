"""Test nearest-neighbour search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from ledgermart.llm import neighbours, queries
from ledgermart.llm.definitions import EMBEDDING_NEIGHBOURS
from ledgermart.llm.neighbours import Quantised, find_nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_matches_reference,
    make_df,
    get_sample_folder,
    to_sorted_tuples,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors_df):
    connection = duckdb.connect()
    connection.register(
        "embeddings", vectors_df.select("vec_id", "embedding").toArrow()
    )
    return connection.sql(EMBEDDING_NEIGHBOURS).to_arrow_table()


@pytest.mark.parametrize("dimensions", [1, 16, 1500])
def test_distance_bounds_contain_exact_distances(dimensions):
    rng = np.random.default_rng(1)
    vectors = rng.standard_cauchy((60, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (60, 1)
    )
    lower, upper = Quantised.of(vectors).distance_bounds(Quantised.of(vectors))
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()


def test_full_recall_with_many_blocks_and_duplicate_vectors(spread_out, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_CANDIDATES", 11)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 8))[rng.integers(0, 20, 2500)]
    points += rng.normal(size=points.shape) * 1e-3
    points[::3] = points[0]
    vectors_df = with_conflicting_columns(
        make_df(spread_out, VECTOR_SCHEMA, enumerate(points.tolist()))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, block_components=1500
    )
    assert_matches_reference(neighbours_df, brute_force_neighbours(vectors_df))


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [3.0, 0]),
        (1, [3.0, 0]),
        (2, [0, 4.0]),
        (3, [0, -4.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [3.0, 0])],
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id <> 3"), vectors_df
    )
    assert to_sorted_tuples(neighbours_df) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 8.0),
    ]


def test_sample_neighbours_match_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    expected = brute_force_neighbours(queries.read_table(spark, folder, "embeddings"))
    assert_matches_reference(queries.embedding_neighbours(spark, folder), expected)
