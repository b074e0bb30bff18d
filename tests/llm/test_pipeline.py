"""Test the corpus pipeline on synthetic data, and the pipeline and all queries on empty tables."""

from functools import partial
from random import Random

import pytest

import corpus_pipeline
from ledgermart.llm import queries
from ledgermart.parallel import run_in_parallel
from tests.llm.support import generate_words, with_conflicting_columns, write_tables
from tests.support import make_df, to_sorted_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path, monkeypatch):
    rng = Random(1)

    def make_text(num_words: int = 120) -> str:
        return " ".join(generate_words(rng, num_words))

    # "grawlix" is a placeholder for toxic language in these synthetic documents.
    clean_docs = {doc_id: make_text() for doc_id in range(40)} | {
        40: make_text(30_000),
        None: make_text(),
    }
    benchmark_text = make_text(30)
    expected_drops = {
        "toxicity": {
            doc_id: f"{make_text()} grawlix {make_text()}" for doc_id in range(100, 120)
        },
        "language_id": {200: None, 201: "", 202: "12 34 $$", 203: "совсем другой язык"},
        "near_dedup": {300: clean_docs[1], 301: f"{clean_docs[2].upper()} with a tail"},
        "decontamination": {400: f"{make_text()} {benchmark_text} {make_text()}"},
    }
    rows_to_drop = [
        row for stage_docs in expected_drops.values() for row in stage_docs.items()
    ]
    rows = [*clean_docs.items(), *rows_to_drop, (3, clean_docs[3])]
    tables = {
        "documents": [
            (doc_id, text, None if doc_id in (5, 203) else "xx", None, None)
            for doc_id, text in rows
        ],
        "labels": [
            (doc_id, None, int(doc_id >= 100))
            for doc_id in [*range(30), *range(100, 116)]
        ],
        "benchmark": [(1, benchmark_text)],
    }
    input_dfs = {
        name: with_conflicting_columns(make_df(spark, SCHEMAS[name], table_rows))
        for name, table_rows in tables.items()
    }
    stage_input_ids = []

    def spy_on_stage(stage, session, docs_df, folder):
        assert docs_df.dtypes == input_dfs["documents"].dtypes
        stage_input_ids.append(
            [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]
        )
        return stage(session, docs_df, folder)

    stages = [
        (name, partial(spy_on_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, **input_dfs))
    for (name, _), before, after in zip(stages, stage_input_ids, stage_input_ids[1:]):
        assert set(before) - set(after) == expected_drops[name].keys()
    assert len(stage_input_ids[-1]) == len(clean_docs)
    assert to_sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == list(
        zip(stage_input_ids[-1])
    )


def test_keeps_documents_when_no_language_labels_exist(spark):
    docs_df = make_df(
        spark, SCHEMAS["documents"], [(1, "some words", None, None, None)]
    )
    assert to_sorted_tuples(
        corpus_pipeline.remove_unidentified(spark, docs_df, "")
    ) == to_sorted_tuples(docs_df)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    tables = {name: make_df(spark, schema, []) for name, schema in SCHEMAS.items()}
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables)


def test_empty_tables_give_empty_results(spark, empty):
    def count_rows(query) -> int:
        return query(spark, empty).toArrow().num_rows

    all_queries = [corpus_pipeline.run, *queries.QUERIES]
    assert not any(
        run_in_parallel(spark, (partial(count_rows, query) for query in all_queries))
    )
