"""Test CRF inference against enumeration, and language ID on unseen and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import make_documents_df, table
from viewlens.llm import queries, tables
from viewlens.llm.crf import Posterior
from viewlens.llm.language_id import (
    identify_languages,
    filter_by_language_share,
    train_language_model,
)

# Three synthetic languages that all share the word "ok".
SYLLABLES = {"ka": "ka ki ku ta ti", "lo": "lo la mö ne ta", "шу": "шу ша да ни"}


def phrase(rng, language, num_words):
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(3, 4))) for _ in range(num_words)
    ]
    return " ".join("ok" if n % 5 == 2 else word for n, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (phrase(rng, language, 40), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    rows += [(None, "ka"), ("", "lo"), ("123", "lo"), ("kaki", None), rows[0]]
    return train_language_model(table(spark, rows, "text string, lang string"))


def test_marginals_and_transition_counts_match_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        label_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            scores[positions, paths].sum(axis=1) + transitions[label_pairs].sum(axis=1)
        )
        np.add.at(marginals, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(transition_counts, label_pairs, weights[:, None] / weights.sum())
    posterior = Posterior(scores, offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-4)
    assert posterior.transition_counts() == pytest.approx(transition_counts, abs=1e-3)


def test_evidence_propagates_across_chunks_with_strong_self_transitions():
    scores = np.zeros((1_000, 2))
    scores[500, 1] = np.log(9)
    marginals = Posterior(scores, np.array([0, 1_000]), 20 * np.eye(2)).marginals()
    assert marginals[:, 1] == pytest.approx(0.9, abs=1e-3)


def test_spans_match_language_switches_and_context_disambiguates_shared_word(
    spark, model
):
    rng = random.Random(1)
    languages = ["lo", "ka", "шу", "ka"]
    segments = [phrase(rng, language, 10) for language in languages]
    (row,) = identify_languages(
        make_documents_df(spark, [", ".join(segments)]), model
    ).collect()
    spans = [(row.text[span.start : span.end], span.lang) for span in row.lang_spans]
    assert spans == list(zip(segments, languages))
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.5, abs=0.02))


def test_handles_edge_case_texts_and_late_dominant_language(spark, model):
    rng = random.Random(2)
    late_switch_text = phrase(rng, "lo", 100_000) + " " + phrase(rng, "шу", 200_000)
    mixed_text = " ".join(
        phrase(rng, language, 30 + n) for n, language in enumerate(SYLLABLES)
    )
    documents = make_documents_df(
        spark, [None, "", "12 - ́!", "KAKIKU", "KAKIKU", late_switch_text, mixed_text]
    )
    predictions_df = identify_languages(documents, model).orderBy("doc_id")
    rows = predictions_df.select("lang_pred", "score").collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["ka", "ka", "шу", "шу"]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    filtered_df = filter_by_language_share(documents, model)
    assert filtered_df.collect() == documents.filter("doc_id IN (3, 4, 5)").collect()


def test_empty_training_set_predicts_undetermined_and_keeps_all_rows(spark):
    empty_df = table(spark, [], "text string, lang string")
    model = train_language_model(empty_df)
    documents = make_documents_df(spark, ["kaki"])
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(documents, model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert filter_by_language_share(documents, model).count() == 1


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents = tables.documents(spark, sample_dir)
    masked_lang = when(queries.is_held_out(), "hidden").otherwise(col("lang"))
    documents.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        queries.document_languages(spark, tmp_path).join(documents, "doc_id").collect()
    )
    assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
