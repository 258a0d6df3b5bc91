"""Test language identification and mixture proportions on unseen texts in synthetic languages."""

import numpy as np
import pytest

from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.language_mixture import MixtureConfig, fit_proportions
from tests.llm.support import documents, generate_text, table
from tests.support import rows_of

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ka schü ne tz ber", "cc": "жа до ли ну"}


def labelled(spark, rows):
    return table(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    return fit_language_model(
        labelled(spark, [*rows, (None, "zzz"), ("aa", None), ("dd", "123")])
    )


def test_expectation_maximisation_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).random((2, 40)) ** 4
    config = MixtureConfig(tolerance=1e-9, max_iterations=1000)
    proportions, _ = fit_proportions(
        likelihoods, np.array([40]), np.ones((2, 1)), config
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    best_idx = (
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]).sum(axis=1).argmax()
    )
    assert proportions[0, 0] == pytest.approx(best_idx / 1000, abs=1e-3)


def test_identifies_language_of_unseen_monolingual_texts(spark, model):
    labels = list(SYLLABLES) * 20
    rows = [
        (n, generate_text(100 + n, 8 + n, SYLLABLES[lang]).upper())
        for n, lang in enumerate(labels)
    ]
    result = rows_of(identify_languages(documents(spark, rows), model))
    assert model.languages == ("aa", "bb", "cc")
    assert [(lang, proportions) for _, lang, _, proportions in result] == [
        (label, [(label, 1.0)]) for label in labels
    ]
    assert all(0.9 < score <= 1 for _, _, score, _ in result)


def test_estimates_proportions_of_long_multilingual_text(spark, model):
    cc_text = generate_text(1, 60_000, SYLLABLES["cc"])
    aa_text = generate_text(2, 200_000, SYLLABLES["aa"])
    (result,) = identify_languages(
        documents(spark, [(1, f"{cc_text} {aa_text}")]), model
    ).collect()
    aa_proportion = len(aa_text.encode()) / len((cc_text + aa_text).encode())
    assert result.lang_pred == "aa"
    assert dict(result.languages) == pytest.approx(
        {"aa": aa_proportion, "cc": 1 - aa_proportion}, abs=0.01
    )


@pytest.mark.parametrize("twins", [{}, {"ab": SYLLABLES["aa"]}])
def test_detects_all_languages_even_after_candidate_with_no_likelihood_gain(
    spark, twins
):
    syllables_by_lang = SYLLABLES | {
        "dd": "γα δε λι",
        "ee": "wy xo qu",
        "ff": "pra fid hoj",
    }
    rows = [
        (lang, generate_text(0, 2000, syllables))
        for lang, syllables in (syllables_by_lang | twins).items()
    ]
    passages = {
        lang: generate_text(1, 4000 if lang == "aa" else 500, syllables_by_lang[lang])
        for lang in syllables_by_lang
    }
    text = " ".join(passages.values())
    docs = documents(spark, [(1, passages["bb"]), (2, text)]).coalesce(1)
    monolingual, multilingual = sorted(
        identify_languages(docs, fit_language_model(labelled(spark, rows))).collect()
    )
    expected = {
        lang: len(passage.encode()) / len(text.encode())
        for lang, passage in passages.items()
    }
    expected |= dict.fromkeys(["aa", *twins], expected["aa"] / (1 + len(twins)))
    assert dict(monolingual.languages) == {"bb": 1.0}
    assert dict(multilingual.languages) == pytest.approx(expected, abs=0.01)
    assert multilingual.score == pytest.approx(expected["aa"], abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, ""), (1, None), (1, None), (2, "12 + 3 \n"), (3, "🙂 …")]
    result = identify_languages(documents(spark, rows), model)
    assert rows_of(result) == [(doc_id, "und", 0.0, []) for doc_id, _ in rows]


def test_handles_invalid_utf8(spark, model):
    malformed_df = spark.sql(
        "SELECT 1 AS doc_id, concat('kalo mine ', string(X'FF'), ' suka') AS text"
    )
    assert identify_languages(malformed_df, model).first().lang_pred == "aa"


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        labelled(spark, [("y", "same words"), ("x", "same words")])
    )
    (result,) = identify_languages(
        documents(spark, [(1, "words")]), tied_model
    ).collect()
    assert (result.lang_pred, result.score) == ("x", pytest.approx(0.5))


def test_handles_empty_inputs(spark, model):
    assert rows_of(identify_languages(documents(spark, []), model)) == []
    result = identify_languages(
        documents(spark, [(1, "ka")]), fit_language_model(labelled(spark, []))
    )
    assert rows_of(result) == [(1, "und", 0.0, [])]
