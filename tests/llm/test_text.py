"""Test word tokenization, hashing and batch splitting."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from ledgermart.llm.arrays import MAX_COUNT_SEGMENTS
from ledgermart.llm.batches import map_text, split_batches
from ledgermart.llm.text import Characters
from tests.support import to_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé9\u0301 ,\n\x00漢🙂", max_size=12), max_size=5))
def test_words_match_regex_and_hash_consistently(texts):
    characters = Characters(pa.array(texts, pa.string()))
    words = characters.words()
    actual = [
        "".join(map(chr, characters.codes[start:end]))
        for start, end in zip(words.starts, words.ends)
    ]
    expected = [regex.findall("漢|[abé9\u0301]+", text) for text in texts]
    assert actual == [word for matches in expected for word in matches]
    assert words.counts.tolist() == list(map(len, expected))
    hashes = characters.hashes(words.starts, words.ends).tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_split_batches_respects_byte_and_row_limits():
    texts = ["x" * 400] * 10 + ["y" * 9000] + [""] * 70_000
    batch = pa.record_batch({"t": texts})
    for byte_limit in (1000, 10**6):
        parts = [
            part["t"].to_pylist() for part in split_batches([batch], "t", byte_limit)
        ]
        assert [text for part in parts for text in part] == texts
        assert all(len("".join(part[:-1])) <= byte_limit for part in parts)
        assert max(map(len, parts)) <= MAX_COUNT_SEGMENTS


def test_map_text_sanitizes_nulls_and_invalid_utf8(spark):
    # The second row deliberately contains invalid UTF-8.
    text_col = when(col("id") == 1, lit(b"a\xffb").cast("string"))
    result_df = spark.range(2).select(
        map_text(text_col, lambda texts: texts, "string").alias("text")
    )
    assert to_sorted_tuples(result_df) == [("",), ("a\ufffdb",)]
