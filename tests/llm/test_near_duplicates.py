"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm import near_duplicates
from ledgermart.llm.near_duplicates import (
    SimilarityConfig,
    drop_duplicates,
    find_duplicate_classes,
)
from ledgermart.llm.shingles import (
    Bags,
    probability_jaccard,
    minhash_signatures,
    similarity_upper_bounds,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples


def count_shingles(text: str, width: int = 5) -> Counter:
    words = text.split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(n * max(a / weight_x, b / weight_y) for (a, b), n in weight_pairs.items())
        for (weight_x, weight_y), count in weight_pairs.items()
        if weight_x and weight_y
    )


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, labels = [count_shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and reference_probability_jaccard(bags[i], bags[j]) > 0.8 - 1e-9
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def repetitive() -> list[str]:
    rng = Random(1)
    weights_per_text = [[rng.random() ** 3 for _ in "abcdefgh"] for _ in range(12)]
    return [
        " ".join(rng.choices("abcdefgh", weights, k=rng.randint(1, 60)))
        for weights in weights_per_text
    ]


def test_jaccard_upper_bound_and_minhash_are_consistent_with_reference(repetitive):
    bags = Bags.of_texts(pa.array(repetitive), 1)
    upper_bounds = similarity_upper_bounds(bags, bags)
    signatures = minhash_signatures(bags, 4096)
    for i, j in combinations(range(len(bags)), 2):
        expected = reference_probability_jaccard(
            *(count_shingles(repetitive[n], 1) for n in (i, j))
        )
        assert probability_jaccard(bags[i], bags[j]) == pytest.approx(expected)
        assert upper_bounds[i, j] >= expected
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.035
        )


def test_minhash_signatures_are_independent_of_batching(repetitive):
    batched = minhash_signatures(Bags.of_texts(pa.array(repetitive), 2), 64)
    unbatched = [
        minhash_signatures(Bags.of_texts(pa.array([text]), 2), 64)[0]
        for text in repetitive
    ]
    assert np.array_equal(batched, unbatched)


def test_clusters_match_brute_force_when_groups_span_many_tiles(
    spread_out, monkeypatch
):
    rng = Random(2)

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for i in rng.sample(range(len(words) - num_edits), num_edits):
            words[i : i + 1] = generate_words(rng, rng.randrange(2))
        return words

    # Derive each variant from a random earlier one so that many edges bypass the most central text.
    variants = [generate_words(rng, 150)]
    passage = generate_words(rng, 80)
    base_words = generate_words(rng, 104)
    for _ in range(120):
        variants.append(apply_random_edits(rng.choice(variants), rng.randint(1, 6)))
    texts = [
        *variants,
        *(passage + generate_words(rng, rng.randint(5, 40)) for _ in range(60)),
        *(base_words[:length] for length in (104, 84, 67)),
        *(passage[:10] * repeats + passage[50:] for repeats in (1, 2, 30, 33)),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [texts[3]] * 90
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_DIGESTS", 0)
    clusters_df = find_duplicate_classes(
        make_documents_df(spread_out, texts), SimilarityConfig(block_shingles=3000)
    )
    expected = brute_force_clusters(texts)
    assert 40 < len(set(expected)) < 150
    assert to_sorted_tuples(clusters_df) == list(enumerate(expected))


def test_deduplication_handles_duplicate_texts_repeated_rows_and_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "?!"),
        (40, "ONE!"),
        (None, "12,345"),
        (41, "!?"),
    ]
    rows += [(None, "nameless")] * 2 + [(5, "same id, other text")]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = set(rows) - {(1, ""), (40, "ONE!"), (None, "12,345")}
    assert Counter(to_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )
