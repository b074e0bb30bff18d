"""Test cached word-level encoding and the length histogram against the reference tokenizer."""

import math
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from ledgermart.llm import encoding
from ledgermart.llm.encoding import ID_TYPE, Encoder, get_tokenizer_path
from ledgermart.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from ledgermart.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    reference_token_ids,
)
from tests.support import to_records, to_sorted_tuples


@pytest.mark.parametrize("vocabulary", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_word_level_encoding_matches_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 50_000)
    rng = Random(1)
    fragments = [
        *"aJΣİ漢9.,!'  \n\t\x00\x1c\x85\u00a0\u2003\u200b\u030c🙂",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS[1:]
    encoder = Encoder(Path(get_tokenizer_path(vocabulary)).read_text("utf-8"))
    text_array = pa.array(texts)
    encoded = [
        ids
        for start in range(0, len(texts), 500)
        for ids in encoder.encode(text_array[start:][:500])
    ]
    actual = [np.frombuffer(ids.as_py(), ID_TYPE).tolist() for ids in encoded]
    assert actual == reference_token_ids(vocabulary, texts)
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [b"", b""]


def test_rejects_tokenizer_that_crosses_word_boundaries():
    whole_text_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    with pytest.raises(ValueError, match="neighbouring words"):
        Encoder(whole_text_tokenizer.to_str()).check()


def test_histogram_quantiles_and_truncated_totals_match_reference(spread_out):
    rng = Random(2)
    texts = [
        " ".join(generate_words(rng, rng.randrange(30))) for _ in range(76)
    ] + EDGE_CASE_TEXTS * 2
    lengths = sorted(map(len, reference_token_ids(COUNTING_TOKENIZER, texts)))
    histogram_df = length_histogram(
        make_documents_df(spread_out, texts), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert sorted(to_records(histogram_df), key=lambda row: row["length"]) == [
        {
            "length": n,
            "documents": lengths.count(n),
            "tokens": n * lengths.count(n),
            "documents_at_least": sum(length >= n for length in lengths),
            "tokens_at_least": sum(length for length in lengths if length >= n),
            "quantile": sum(length <= n for length in lengths) / 100,
            "truncated_tokens": sum(min(length, n) for length in lengths),
            "total_documents": 100,
            "total_tokens": sum(lengths),
        }
        for n in sorted(set(lengths))
    ]
    assert to_sorted_tuples(length_quantiles(histogram_df, [0, 0.07, 0.555, 1])) == [
        (percent / 100, lengths[max(math.ceil(percent), 1) - 1])
        for percent in (0, 7, 55.5, 100)
    ]
    retained_tokens = {
        limit: sum(min(n, limit) for n in lengths) for limit in (0, 17, 4096, 10**9)
    }
    assert to_sorted_tuples(truncated_totals(histogram_df, list(retained_tokens))) == [
        (limit, sum(n > limit for n in lengths), sum(lengths) - tokens, tokens)
        for limit, tokens in retained_tokens.items()
    ]
