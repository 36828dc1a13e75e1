import zlib

import numpy as np
import pyarrow as pa
import pytest

from ratecraft.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string"
LABELLED_DOCS = [
    (n, generate_text(n, 40, name), name) for n, name in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, generate_text(1, 9), "ka"),
        (901, None, "xx"),
        (902, "12", "xx"),
        (903, "kaki", None),
    ]
    docs = make_df(spark, LABELLED_DOCS + LABELLED_DOCS[:9] + invalid_rows, SCHEMA)
    return language.fit_language_model(docs, landmarks=20)


def test_kernel_matches_cosine_similarity_of_per_text_ngram_sets():
    texts = ["Banana bread", "bandana", "", "хлеб, bread"]
    padded = [" banana bread ", " bandana ", "  ", " хлеб  bread "]
    ngram_sets = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    ngrams = [
        row.values.to_numpy()
        for row in language.NgramPresenceMatrix(pa.array(texts)).rows()
    ]
    np.testing.assert_allclose(language.Landmarks(ngrams).kernel(ngrams), expected)


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )


def test_edge_case_and_long_texts(spark, model):
    assert model.languages == ("br", "ka", "ru")
    text_with_numeric_prefix = "1234 " * 100_000 + generate_text(7, 30, "ru")
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, text_with_numeric_prefix]),
        "verdict",
        "score",
    )
    rows = language.identify_language(docs, model).collect()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.verdict == "mine"
    assert rows[-1].lang_pred == "ru"


def test_filter_drops_undetermined_texts_and_fills_in_languages(spark, model):
    rows = [
        (1, generate_text(200, 20, "br"), None),
        (2, "1 2 3", "ka"),
        (3, generate_text(201, 20), "given"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA), "score", "row")
    filtered = language.filter_by_language_score(docs, model)
    actual = [(row.doc_id, row.lang, row.score) for row in filtered.collect()]
    assert actual == [(1, "br", "mine"), (3, "given", "mine")]


def test_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [(n, generate_text(n, 20), "ka") for n in range(500)] + [
        (500, generate_text(0, 20, "ru"), "ru")
    ]
    fitted_model = language.fit_language_model(
        make_df(spark, rows, SCHEMA), max_examples=12
    )
    assert fitted_model.languages == ("ka", "ru")


def test_max_languages_excludes_spurious_labels(spark):
    mislabelled_rows = [
        (1000 + n, generate_text(n, 20), f"stray-{n}") for n in range(300)
    ]
    fitted_model = language.fit_language_model(
        make_df(spark, LABELLED_DOCS + mislabelled_rows, SCHEMA), max_languages=3
    )
    assert fitted_model.languages == ("br", "ka", "ru")


def test_batch_scoring_matches_per_language_scoring():
    presence = language.NgramPresenceMatrix(pa.array(["kaki mona", "", "wulfberg"]))
    weights = np.random.default_rng(0).random((19, language.NGRAM_BUCKETS))
    per_language_scores = np.hstack([presence.times(row[None]) for row in weights])
    np.testing.assert_allclose(presence.times(weights), per_language_scores)


def test_predicts_undetermined_without_training_examples(spark):
    empty_df = make_df(spark, [], SCHEMA)
    fitted_model = language.fit_language_model(empty_df)
    assert language.identify_language(empty_df, fitted_model).collect() == []
    assert language.identify_language(
        make_documents_df(spark, ["kaki"]), fitted_model
    ).first()[2:] == ("und", 0)
