"""Tests for compression-based language identification."""

import pytest

from reviewdock.llm.language_id import identify_languages, train_dictionaries
from reviewdock.llm.plans import document_languages
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, make_documents_df, read_table_rows

ENGLISH = "the quick brown fox jumps over the lazy dog and runs through the forest"
GERMAN = (
    "der schnelle braune Fuchs springt über den faulen Hund und läuft durch den Wald"
)
LABELLED_SCHEMA = "text STRING, lang STRING"


def test_identifies_language_of_held_out_documents(spark, recorded_larger):
    labels = dict(read_table_rows(recorded_larger, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, recorded_larger).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    held_out = [row for row in predictions if row.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    assert all(row.lang_accepted in ("und", labels[row.doc_id]) for row in held_out)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_dictionaries_are_bounded_and_ignore_duplicates_and_unlabelled_rows(spark):
    labelled_rows = [
        (ENGLISH, "en"),
        *[(GERMAN, "de")] * 5,
        ("123", "xx"),
        (None, "yy"),
        ("abc", None),
    ]
    dictionaries = train_dictionaries(
        make_df(spark, labelled_rows, LABELLED_SCHEMA), dictionary_bytes=30
    )
    assert list(dictionaries) == ["de", "en"]
    assert dictionaries["en"].endswith(b" the ") and dictionaries["de"].endswith(
        b" den "
    )
    assert all(20 < len(content) <= 30 for content in dictionaries.values())
    with pytest.raises(ValueError, match="more than 1"):
        train_dictionaries(
            make_df(spark, labelled_rows, LABELLED_SCHEMA), max_languages=1
        )


def test_rejects_texts_without_letters_and_low_margin_predictions(spark):
    dictionaries = {
        "en": ENGLISH.encode(),
        "de": GERMAN.encode(),
        "at": GERMAN.encode(),
    }
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (1, ENGLISH[4:50].upper()), (2, GERMAN[4:50])]
    )
    predictions = identify_languages(docs_df, dictionaries).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 2
    by_id = {row.doc_id: row for row in predictions}
    for letterless_id in (-5, -4, -3, -2):
        assert by_id[letterless_id][1:] == ("und", "und", 0, 0, True)
    assert (by_id[1].lang, by_id[1].rejected) == ("en", False) and by_id[1].score > 0.99
    assert by_id[2][1:] == ("und", "at", pytest.approx(0.5), 0, True)


def test_weights_start_and_end_of_long_text_equally(spark, recorded):
    labelled_rows = read_table_rows(recorded, "documents", "text", "lang")
    english, german = (
        " ".join(text for text, lang in labelled_rows if lang == code)
        for code in ("en", "de")
    )
    dictionaries = {"en": english[:9000].encode(), "de": german[:9000].encode()}
    docs_df = make_documents_df(
        spark, [(1, german[9000:30_000] + english[9000:150_000], "a")]
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, dictionaries), "best_lang"
    ) == [("en",)]


def test_handles_empty_training_data_and_empty_input(spark):
    assert train_dictionaries(make_df(spark, [], LABELLED_SCHEMA)) == {}
    undetermined_df = identify_languages(
        make_documents_df(spark, [(1, ENGLISH, "a")]), {}
    )
    assert collect_sorted_rows(undetermined_df) == [(1, "und", "und", 0, 0, True)]
    assert (
        collect_sorted_rows(
            identify_languages(make_documents_df(spark, []), {"en": b"the"})
        )
        == []
    )
