"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

import corpus_pipeline
from grantloom.llm.queries import WORD_VOCABULARY
from grantloom.sources.scratch import materialize
from tests.llm.samples import (
    reference_token_ids,
    random_text,
    table,
    unpack_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
FIRST = random_text(1, 200)
SECOND = random_text(2, 200)
PASSAGE = random_text(3, 60)
ROWS = [
    (1, f"{FIRST} {PASSAGE}", "xx", "a", None),
    (2, f"{FIRST} {PASSAGE} edited", "xx", "a", 0),
    (3, f"{PASSAGE}\n{SECOND}", None, None, 0),
    (4, PASSAGE, "xx", "b", 0),
    (5, "12 34 -- 56", "xx", "b", 0),
    (6, None, None, None, None),
    (7, random_text(4, 30_000), "xx", "b", 5),
    (7, "", "xx", "b", 0),
    (None, random_text(5, 80), "xx", "b", 0),
]


def test_each_stage_filters_documents_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(table(spark, ROWS, COLUMNS))
    expected_ids_per_stage = [[1, 2, 3, 4, 7], [1, 3, 4, 7], [1, 3, 7]]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_per_stage, strict=True
    ):
        result_df = materialize(stage(spark, docs_df, "unused"))
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(collect_tuples(result_df, "doc_id", "n_words")) == [
            (doc_id, "extra") for doc_id in expected_ids
        ]
        docs_df = result_df
    expected = [(1, "xx", None), (3, "xx", len(SECOND)), (7, "xx", 5)]
    assert_same_rows(docs_df.select("doc_id", "lang", "n_chars"), expected)


def test_language_filter_keeps_unlabeled_corpus(spark):
    rows = [
        (1, FIRST, None, "a", 0),
        (2, SECOND, "", "a", 0),
        (3, None, "und", None, None),
    ]
    docs_df = table(spark, [*rows, rows[0], (None, PASSAGE, None, "a", 0)], COLUMNS)
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, "unused"), rows
    )


def test_downstream_stages_keep_null_and_empty_texts(spark):
    docs_df = table(
        spark, [(1, None, None, None, None)] * 2 + [(2, "", None, None, 0)], COLUMNS
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert sorted(collect_tuples(stage(spark, docs_df, "unused"), "doc_id")) == [
            (1,),
            (2,),
        ]


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, tmp_path):
    table(spark, ROWS, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {1, 3, 7}
    deduplicated_tokens = [
        unpack_ids(piece.ids) for piece in pieces if piece.doc_id == 3
    ]
    assert deduplicated_tokens == [[*reference_token_ids(WORD_VOCABULARY, SECOND), 1]]


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
