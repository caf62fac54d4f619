"""Test that the kernel matches its definition and the classifier detects obfuscated insults.

All sentences and insults here are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import random_words, make_documents_df, table
from viewlens.llm import queries, tables
from viewlens.llm.string_kernel import DECAY, SubsequenceKernel
from viewlens.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from viewlens.llm.words import Strings

INSULTS = ("blockhead", "nitwit", "dunce")
BENIGN_WORDS = "you are a the what such block head wit knit dance once ahead with lock nice day".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(None, 1), ("", 0), ("dance", None), ("nice", 7)]
    for i in range(400):
        words = rng.choices(BENIGN_WORDS, k=8)
        if is_toxic := i % 4 == 0:
            words.insert(rng.randrange(8), rng.choice(INSULTS))
        rows.append((" ".join(words), int(is_toxic)))
    return train_toxicity_model(
        table(spark, rows + rows[:50], "text string, toxic int")
    )


def test_kernel_matches_definition():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[i] for i in indices)] += DECAY ** (
                indices[2] - indices[0] - 2
            )
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    def similarity(left, right):
        return sum(
            weight * extract_features(right).get(s, 0)
            for s, weight in extract_features(left).items()
        )

    landmarks = ["banana", "bandé", "n"]
    words = ["banana", "a", "abandanna", "néa", "bbbb"]
    expected = np.array(
        [[similarity(word, landmark) for landmark in landmarks] for word in words]
    )
    kernel = SubsequenceKernel(Strings.of(landmarks))
    coefficients = np.array([1.0, -2.0, 0.5])
    assert kernel.matrix(Strings.of(words)) == pytest.approx(expected, abs=1e-5)
    weighted_sums = kernel.against(kernel.combination(coefficients), Strings.of(words))
    assert weighted_sums == pytest.approx(expected @ coefficients, abs=1e-5)


def test_drops_obfuscated_insults_and_keeps_benign_and_edge_case_rows(spark, model):
    obfuscated_insults = [
        "NITWIT!",
        "d.u.n.c.e",
        "n i t w i t",
        "blockkhead",
        "nitxwit",
        "dun4ce",
        "block-head",
    ]
    toxic = [
        f"you are such a nice {insult} with the dance" for insult in obfuscated_insults
    ]
    toxic.append("what a nice day " * 150_000 + "you dunce, you nitwit")
    benign = [None, "", "123", "knit the head", "knit the head"]
    benign += ["dance" * 50_000, "a nice block " * 9_999]
    documents_df = make_documents_df(spark, benign + toxic)
    assert (
        drop_toxic(documents_df, model).collect()
        == documents_df.limit(len(benign)).collect()
    )
    scores = [
        row.score
        for row in score_toxicity(documents_df, model).select("score").collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


def test_learns_insults_outside_landmark_set(spark):
    rng = random.Random(5)
    insults = random_words(rng, 600)
    benign = random_words(rng, 300)
    rows = [(" ".join(rng.sample(benign, 4)), 0) for _ in range(2400)]
    for _ in range(16):
        rng.shuffle(insults)
        rows += [(" ".join(insults[i : i + 4]), 1) for i in range(0, len(insults), 4)]
    classifier = train_toxicity_model(
        table(spark, rows, "text string, toxic int")
    ).machine
    assert (classifier.margins(Strings.of(insults)) > 0).sum() == len(insults)
    assert (classifier.margins(Strings.of(benign)) > 0).sum() == 0


@pytest.mark.parametrize("rows", [[], [("only clean", 0)], [("only toxic", 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    labeled_df = table(spark, rows, "text string, toxic int")
    scored_df = score_toxicity(labeled_df, train_toxicity_model(labeled_df))
    assert [row.score for row in scored_df.collect()] == [0] * len(rows)


def test_predicts_held_out_labels_without_leakage(spark, large_dir, tmp_path):
    labels_df = tables.labels(spark, large_dir)
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    held_out_df = (
        queries.document_toxicity(spark, tmp_path)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out_df.collect()
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.92
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
