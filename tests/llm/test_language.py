import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import language, queries
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    make_random_text,
    make_text_dataframe,
)

ALPHABETS = {"aa": "aeioulmn", "bb": "aeiurstk", "ru": "абвгдеиклм"}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(300, seed, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(9)
    ]
    rows += [rows[0]] * 300 + [
        (None, "aa"),
        ("123", "digits"),
        ("unlabelled", None),
        ("q", "tiny"),
    ]
    return language.train_language_model(
        make_dataframe(spark, rows, SCHEMA), passages_per_language=40
    )


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count, start = 1, 0
    for end in range(2, len(text) + 1):
        if text[start:end] not in reference or (end - 1) % language.SEGMENT_LENGTH == 0:
            phrase_count, start = phrase_count + 1, end - 1
    return phrase_count


@given(st.text("abc", max_size=30), st.text("abc", max_size=5))
def test_suffix_automaton_matches_substring_search(text, pattern):
    transitions = language.build_suffix_automaton(text.encode())
    state = 0
    for symbol in pattern.encode():
        state = None if state is None else transitions[state].get(symbol)
    assert (state is not None) == (pattern in text)
    assert len(transitions) <= 2 * len(text) + 1


def test_scores_match_brute_force_parse(spark):
    references = {
        lang: make_random_text(30, 1, alphabet) for lang, alphabet in ALPHABETS.items()
    }
    model = language.train_language_model(
        make_dataframe(spark, [(t, lang) for lang, t in references.items()], SCHEMA)
    )
    texts = [
        make_random_text(size, size, alphabet)
        for alphabet in ALPHABETS.values()
        for size in (1, 9, 400)
    ]
    rows = collect_by_id(
        language.identify_languages(make_text_dataframe(spark, texts), model)
    )
    references = {lang: language.normalize(text) for lang, text in references.items()}
    for doc_id, text in enumerate(map(language.normalize, texts)):
        phrase_counts = {
            lang: brute_force_phrase_count(text, references[lang])
            for lang in references
        }
        bits = {
            lang: phrase_counts[lang] * (math.log2(len(references[lang])) + 8)
            for lang in references
        }
        best_lang, second_lang, _ = sorted(references, key=bits.get)
        assert rows[doc_id]["lang_pred"] == best_lang
        assert rows[doc_id]["score"] == pytest.approx(
            1 - bits[best_lang] / bits[second_lang]
        )
        assert rows[doc_id]["fit"] == pytest.approx(
            1 - (phrase_counts[best_lang] - 1) / len(text)
        )


def test_identifies_languages_of_held_out_documents(spark, medium_data, documents):
    rows = collect_by_id(queries.predicted_languages(spark, medium_data))
    held_out = [doc for doc in documents if rows[doc["doc_id"]]["held_out"]]
    num_correct = sum(
        rows[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert len(rows) == len(documents) and num_correct > 0.97 * len(held_out) > 150


def test_handles_edge_cases_and_scores_full_text(spark, model):
    mostly_bb = f"{make_random_text(20_000, 1, ALPHABETS['aa'])} {make_random_text(200_000, 2, ALPHABETS['bb'])}"
    texts = [
        None,
        "",
        "12 + 3 🙂",
        make_random_text(20, 77, ALPHABETS["ru"]).upper(),
        mostly_bb,
    ]
    rows = collect_by_id(
        language.identify_languages(make_text_dataframe(spark, texts), model)
    )
    assert [rows[doc_id]["lang_pred"] for doc_id in range(5)] == [
        "und",
        "und",
        "und",
        "ru",
        "bb",
    ]
    assert all(0 <= row["score"] <= 1 and 0 <= row["fit"] <= 1 for row in rows.values())
    assert sorted(row.lang for row in model.collect()) == ["aa", "bb", "ru", "tiny"]
    assert all(row.size <= 40 * 2 * 257 for row in model.collect())


def test_filter_drops_only_unknown_or_mixed_language_texts(spark, model):
    texts = [
        make_random_text(50, 99, ALPHABETS["aa"]),
        None,
        "?!",
        "日本語のテキストです" * 5,
    ]
    texts.append(
        f"{make_random_text(200, 98, ALPHABETS['aa'])} {make_random_text(200, 97, ALPHABETS['bb'])}"
    )
    docs_df = make_text_dataframe(spark, texts)
    filtered_df = language.keep_known_languages(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 0]
    assert (
        filtered_df._jdf.queryExecution().sparkPlan().toString().count("predict(") <= 2
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.train_language_model(make_dataframe(spark, [], SCHEMA))
    predictions_df = language.identify_languages(
        make_text_dataframe(spark, ["words"]), empty_model
    )
    assert predictions_df.collect() == [(0, "und", 0, 0)]
    assert (
        language.identify_languages(make_text_dataframe(spark, []), model).collect()
        == []
    )
