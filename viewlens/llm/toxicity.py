"""Toxicity scoring with a string-kernel support vector machine (SVM).

A few insults make a text toxic regardless of its length, so the SVM classifies individual terms. A
logistic model then converts a text's maximum term margin and hit count into a score. Labels apply
to whole sentences or documents, so training first selects the terms that best explain the toxic
labels as positive examples. Terms from clean texts are the negative examples, extended through
several rounds of hard negative mining.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    left,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from viewlens.llm import arrays, words
from viewlens.llm.batches import (
    Columns,
    filter_by_text,
    sanitize_text,
    with_computed_columns,
)
from viewlens.llm.sampling import stratified_sample
from viewlens.llm.string_kernel import KernelSVM, fit_kernel_svm
from viewlens.llm.words import Strings
from viewlens.operators.partitions import repartition_evenly
from viewlens.storage.workspace import materialize

THRESHOLD = 0.3

_TERM_LETTERS = 20
_TERM_STRIDE = 8
_STEM_LETTERS = 5
_MIN_PRECISION = 0.7
_MINING_ROUNDS = 2
_INSERTION_MARKER = "#"
_NO_TERM_MARGIN = -10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A term-level SVM and the logistic calibration weights for a text's pooled margins."""

    machine: KernelSVM | None = None
    curve: np.ndarray | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.machine is None:
            return np.zeros(len(texts))
        features = _pooled_margins(self.machine, texts)
        return _sigmoid(features @ self.curve) * (features[:, 0] > _NO_TERM_MARGIN)


def train_toxicity_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    sample_size: int = 12_000,
    num_landmarks: int = 1024,
) -> ToxicityModel:
    """Train the model on at most ``sample_size`` labelled texts, half from each class.

    Rows with null or empty text, or a label other than 0 or 1, are ignored. Duplicate rows count
    once. If no toxic terms are found, as with an empty table, the model scores every text 0. Every
    selected toxic term is used as a positive example, regardless of ``num_landmarks``.
    """
    training_df = labelled_df.select(
        col(text_column).alias("text"), col(label_column).cast("int").alias("label")
    )
    sample = stratified_sample(
        training_df.filter("label IN (0, 1)"), "text", "label", sample_size
    )
    schema = "terms array<string>, family long"
    sample = materialize(
        with_computed_columns(
            repartition_evenly(sample, "text"), col("text"), schema, _list_terms
        )
    )
    term_counts = materialize(_count_terms(sample))
    toxic_terms = _select_toxic_terms(sample, term_counts)
    if not toxic_terms:
        return ToxicityModel()

    clean_terms = term_counts.filter(
        (col("clean") > 0) & ~col("term").isin(list(toxic_terms))
    )
    clean_terms = repartition_evenly(clean_terms, "term")
    negatives = _top_terms(clean_terms, "clean", 2 * num_landmarks)
    obfuscated = {
        t[:i] + _INSERTION_MARKER + t[i:]: 1.0
        for t in toxic_terms
        for i in range(1, len(t))
    }
    top_positives = list(toxic_terms)[: num_landmarks // 2]
    for mining_round in range(_MINING_ROUNDS + 1):
        examples = dict.fromkeys(negatives, -1.0) | obfuscated | toxic_terms
        svm = fit_kernel_svm(examples, [*top_positives, *negatives][:num_landmarks])
        if mining_round < _MINING_ROUNDS:
            negatives = list(
                dict.fromkeys(
                    _mine_hard_negatives(svm, clean_terms, num_landmarks) + negatives
                )
            )
    return ToxicityModel(svm, _calibrate(svm, sample))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability from 0 to 1 that the full text is toxic.

    Scoring is case-insensitive. Insults are also detected with symbols or spaces between all their
    letters (``i.d.i.o.t``, ``i d i o t``), and usually with an inserted letter. Texts that are null
    or contain no letters score 0. Rows are scored independently and without a shuffle.
    """
    return with_computed_columns(
        documents,
        sanitize_text(text_column),
        "score double",
        lambda texts: {"score": model.scores(texts)},
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Null and empty texts are kept."""
    return filter_by_text(
        documents, text_column, lambda texts: model.scores(texts) < threshold
    )


def _extract_terms(texts: pa.Array) -> tuple[Strings, np.ndarray]:
    """Return all terms and the index of each term's source text.

    A term is a run of letters. Runs not separated by whitespace, and sequences of single letters,
    are also merged into an additional term. Long terms are split into overlapping windows.
    """
    runs = words.split_on_non_letters(texts)
    offsets = runs.strings.offsets
    text_idx = arrays.owners(runs.offsets)
    token_idx = np.searchsorted(
        words.split_on_whitespace(texts).starts, runs.starts, "right"
    )
    is_single_letter = np.diff(offsets) == 1
    is_continuation = np.zeros(len(offsets), bool)
    is_continuation[1:-1] = (token_idx[1:] == token_idx[:-1]) | (
        is_single_letter[1:] & is_single_letter[:-1]
    )
    is_continuation[runs.offsets] = False
    group_offsets = np.flatnonzero(~is_continuation)
    merged_groups = np.flatnonzero(np.diff(group_offsets) > 1)
    first_runs = np.concatenate(
        [np.arange(len(text_idx)), group_offsets[merged_groups]]
    )
    starts = offsets[first_runs]
    ends = np.concatenate([offsets[1:], offsets[group_offsets[merged_groups + 1]]])

    lengths = np.minimum(ends - starts, _TERM_LETTERS)
    window_counts = 1 - (starts + lengths - ends) // _TERM_STRIDE
    term_idx = arrays.owners(arrays.lengths_to_offsets(window_counts))
    starts = starts[term_idx] + _TERM_STRIDE * arrays.concat_ranges(0, window_counts)
    starts = np.minimum(starts, (ends - lengths)[term_idx])
    return runs.strings.cut(starts, lengths[term_idx]), text_idx[first_runs[term_idx]]


def _pooled_margins(svm: KernelSVM, texts: pa.Array) -> np.ndarray:
    """Return per-text features: maximum margin, log hit count, log hit density and a bias of 1."""
    terms, text_idx = _extract_terms(texts)
    vocabulary, term_ids = terms.distinct()
    margins = svm.margins(vocabulary)[term_ids]
    max_margins = np.full(len(texts), _NO_TERM_MARGIN, np.float32)
    np.maximum.at(max_margins, text_idx, margins)
    hits = np.bincount(text_idx, np.clip(margins + 0.5, 0, 1), len(texts))
    hit_pct = 100 * hits / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
    return np.column_stack(
        [max_margins, np.log1p(hits), np.log1p(hit_pct), np.ones(len(texts))]
    )


def _list_terms(texts: pa.Array) -> Columns:
    """Return each text's distinct terms and a MinHash that its near-duplicates likely share."""
    terms, text_idx = _extract_terms(texts)
    vocabulary, term_ids = terms.distinct()
    pairs = np.sort(text_idx << 32 | term_ids)
    text_idx, term_ids = np.divmod(pairs[arrays.run_offsets(pairs)[:-1]], 2**32)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return {
        "terms": arrays.to_list_array(
            pa.array(vocabulary.to_list(), pa.string()).take(term_ids), offsets
        ),
        "family": arrays.reduce_segments(np.minimum, *words.shingles(texts, 4), 0).view(
            np.int64
        ),
    }


def _count_terms(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean texts containing each term. Near-duplicates count once."""
    occurrences = sample.select(
        "label", "family", explode("terms").alias("term")
    ).distinct()
    return occurrences.groupBy("term").agg(
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("clean"),
    )


def _select_toxic_terms(sample: DataFrame, term_counts: DataFrame) -> dict[str, float]:
    """Return terms that explain the toxic labels, strongest first, with misclassification costs.

    A term is selected if its association with toxic texts, alone or pooled by stem, is stronger
    than any term would show by chance. Small samples have no such terms, so a term also qualifies
    if it is the strongest term in at least one in 200 toxic texts.
    """
    toxic_total, clean_total, num_terms = term_counts.agg(
        F.sum("toxic"), F.sum("clean"), count("*")
    ).first()
    if not toxic_total or not clean_total:
        return {}
    strength = _log_likelihood_ratio(chance=toxic_total / (toxic_total + clean_total))
    term_counts = term_counts.withColumn("stem", left("term", lit(_STEM_LETTERS)))
    stem_counts = term_counts.groupBy("stem").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )
    candidates = materialize(
        term_counts.filter(strength.isNotNull())
        .join(
            stem_counts.select("stem", strength.alias("of_stem")).dropna(),
            "stem",
            "left",
        )
        .select("term", "toxic", greatest(strength, "of_stem").alias("strength"))
    )

    toxic_texts = sample.filter("label = 1")
    occurrences = toxic_texts.select("family", explode("terms").alias("term")).join(
        candidates, "term"
    )
    strongest_term = F.max(struct("strength", "term"))["term"].alias("term")
    strongest_per_family = occurrences.groupBy("family").agg(strongest_term)
    candidate_stats = candidates.join(
        strongest_per_family.groupBy("term").count(), "term", "left"
    )
    is_significant = col("strength") >= math.log(num_terms)
    selected = candidate_stats.filter(
        is_significant | (200 * col("count") >= toxic_texts.count())
    )
    rows = selected.orderBy(desc("strength"), "term").collect()
    return {row.term: float(row.toxic) for row in rows}


def _log_likelihood_ratio(chance: float) -> Column:
    """Return the log-likelihood ratio against base rate ``chance``; null if precision is too low."""
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    clean_llr = zeroifnull(clean * log((1 - precision) / (1 - chance)))
    is_mostly_toxic = precision >= max(_MIN_PRECISION, chance)
    return when(is_mostly_toxic, toxic * log(precision / chance) + clean_llr)


def _top_terms(terms: DataFrame, sort_column: str, limit: int) -> list[str]:
    return [
        row.term
        for row in terms.orderBy(desc(sort_column), "term").limit(limit).collect()
    ]


def _mine_hard_negatives(
    svm: KernelSVM, clean_terms: DataFrame, limit: int
) -> list[str]:
    def compute_margins(terms: pa.Array) -> Columns:
        return {"margin": svm.margins(Strings.of(terms))}

    scored_df = with_computed_columns(
        clean_terms, col("term"), "margin float", compute_margins
    )
    return _top_terms(scored_df, "margin", limit)


def _calibrate(svm: KernelSVM, sample: DataFrame) -> np.ndarray:
    """Fit logistic calibration weights by Newton's method, with Platt (1999) label smoothing."""

    def compute_features(texts: pa.Array) -> Columns:
        return {"pooled": _pooled_margins(svm, texts).tolist()}

    texts = sample.select("label", "text")
    features_df = with_computed_columns(
        texts, col("text"), "pooled array<double>", compute_features
    )
    labels, features = map(
        np.array, zip(*sorted(features_df.select("label", "pooled").collect()))
    )
    num_toxic = labels.sum()
    num_clean = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge @ weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
