"""Test language identification accuracy on held-out data, and each signal in isolation.

The two toy language corpora, the pages and their URLs are synthetic.
"""

import pytest
from pyspark.sql.functions import col, lit

from grantloom.llm import language_id
from grantloom.llm.queries import corpus_languages
from tests.llm.samples import table, with_conflicting_columns
from tests.support import collect_tuples

INPUT_SCHEMA = "id string, text string, url string, declared string"
# "taxi" is equally frequent in both languages, so it cannot distinguish between them.
ENGLISH = "the quick way with taxi " * 20
GERMAN = "der große zug nach taxi " * 20


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("de", GERMAN),
        ("de", None),
        (None, "ohne"),
    ]
    train_df = with_conflicting_columns(table(spark, rows, "lang string, text string"))
    return language_id.train_text_model(train_df)


def run_language_id(spark, model, rows):
    return language_id.identify_languages(
        with_conflicting_columns(table(spark, rows, INPUT_SCHEMA)), model
    )


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    background = [("seen", GERMAN, "https://www.zug.example/a", "de")] * 30
    background += [("seen", ENGLISH, "https://way.example/b", "en")] * 30
    cases = [
        ("de by host", "taxi", "HTTP://me@www.zug.example:80/c", None),
        ("en by host", "taxi", "way.example", None),
        ("de by domain", "taxi", "https://new.zug.example", None),
        ("de by suffix", "taxi", "https://unseen.example.de", None),
        ("en by suffix", "taxi", "https://unseen.example.uk", None),
        ("de by markup", "taxi", "https://one.test", "de"),
        ("en by markup", "taxi", "https://two.invalid", "en"),
        ("en by text", ENGLISH, "https://www.zug.example/d", "de"),
    ]
    actual = dict(
        collect_tuples(
            run_language_id(spark, model, background + cases), "id", "language"
        )
    )
    assert {name: actual[name] for name, *_ in cases} == {
        name: name[:2] for name, *_ in cases
    }


def test_language_tag_shared_by_all_rows_has_low_weight(spark, model):
    rows = [
        ("seen", GERMAN, "zug.example", "en"),
        ("seen", ENGLISH, "way.example", "en"),
    ] * 40
    predictions_df = run_language_id(
        spark, model, [*rows, ("asked", "taxi", "zug.example", "en")]
    )
    assert collect_tuples(
        predictions_df.filter("id = 'asked' AND confidence > 0.8"), "language"
    ) == [("de",)]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [
        (None, None, None, None),
        ("empty", "", "", ""),
        ("digits", "12 + 34", "::", "en"),
        ("foreign", "日本語の文章です" * 9, None, "ja"),
        *[("twice", GERMAN, None, None)] * 2,
        ("long", GERMAN * 1000 + ENGLISH * 3000, None, None),
    ]
    predictions = run_language_id(spark, model, rows).collect()
    assert len(predictions) == len(rows) and all(
        0 < row.confidence <= 1 for row in predictions
    )
    accepted = sorted((row.id, row.language) for row in predictions if row.accepted)
    assert accepted == [("long", "en"), ("twice", "de"), ("twice", "de")]
    assert {row.text_language for row in predictions if not row.accepted} == {"und"}


def test_corrects_wrong_and_missing_labels_and_drops_rejected_documents(spark, model):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "en"),
        (3, GERMAN, None),
        (4, "12 34", "en"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    docs_df = docs_df.withColumns({"source": lit("a"), "accepted": lit("extra")})
    filtered_df = language_id.filter_identified_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    expected = [(1, "en", "extra"), (2, "de", "extra"), (3, "de", "extra")]
    assert sorted(collect_tuples(filtered_df, "doc_id", "lang", "accepted")) == expected


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert run_language_id(spark, model, []).collect() == []
    empty_model = language_id.train_text_model(
        table(spark, [], "lang string, text string")
    )
    predictions_df = run_language_id(spark, empty_model, [("a", ENGLISH, None, None)])
    assert collect_tuples(predictions_df, "language", "accepted") == [("und", False)]


def test_extracts_text_and_language_tag_from_html(spark):
    pages = [
        '<HTML class=a Lang="DE-at"><script>x="</p>"</script><nav>menu</nav><p>ein&nbsp;zug',
        "<html xml:lang='en_GB'><!-- note --><b>way</b><style>never closed",
        '<html><p lang="fr">plain',
        None,
    ]
    pages_df = table(
        spark,
        [(1, None, html) for html in pages],
        "page_id int, url string, html string",
    )
    actual = collect_tuples(language_id.page_evidence(pages_df), "text", "declared")
    expected = [
        (["ein", "zug"], "de"),
        (["way"], "en"),
        (["plain"], None),
        (None, None),
    ]
    assert [(text and text.split(), tag) for text, tag in actual] == expected


def test_accuracy_on_held_out_documents(spark, generated):
    docs_df = spark.read.parquet(f"{generated}/documents.parquet")
    trained_model = language_id.train_text_model(
        docs_df.filter("doc_id % 2 = 0"), per_language=50
    )
    held_out_df = docs_df.filter("doc_id % 2 = 1").withColumn("doc_id", col("lang"))
    predictions_df = language_id.identify_languages(
        language_id.document_evidence(held_out_df), trained_model
    )
    assert (
        predictions_df.selectExpr("avg(int(accepted AND id = language))").first()[0]
        > 0.97
    )


def test_predictions_cover_all_pages_and_documents_and_match_declared_language(
    spark, generated
):
    predictions_df = corpus_languages(spark, generated)
    for table_name, key in [("documents", "doc_id"), ("pages", "page_id")]:
        source_df = spark.read.parquet(f"{generated}/{table_name}.parquet")
        assert sorted(collect_tuples(predictions_df.dropna(subset=key), key)) == sorted(
            collect_tuples(source_df, key)
        )
    assert (
        predictions_df.selectExpr("avg(int(text_language = declared))").first()[0]
        > 0.95
    )
