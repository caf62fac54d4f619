"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are affixes, character n-grams and lexicon membership. Learned transition weights use
neighbouring words to disambiguate words shared by several languages. Each document has only one
label, so code-switched training data is synthesised by splicing word runs from different documents.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from viewlens.llm import arrays, words
from viewlens.llm.batches import (
    Columns,
    filter_by_text,
    sanitize_text,
    with_computed_columns,
)
from viewlens.llm.crf import Posterior
from viewlens.llm.sampling import stratified_sample
from viewlens.llm.words import Strings

UNDETERMINED_LANGUAGE = "und"

_FEATURE_BITS = 17
_AFFIX_LETTERS = 4
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 12
_SEQUENCE_WORDS = 100
_LEARNING_RATE = 0.1
_L2_PENALTY = 1.0
_SPAN_TYPE = "struct<start: int, end: int, lang: string>"
_PREDICTION_SCHEMA = f"lang_pred string, score double, lang_spans array<{_SPAN_TYPE}>"


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words, each mapped to a code for its set of languages."""

    hashes: np.ndarray
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lexicon entry for each word hash, or 0 if it is not found."""
        indices = np.searchsorted(self.hashes, hashes)
        sentinel = np.zeros(1, np.uint64)
        is_found = np.append(self.hashes, sentinel)[indices] == hashes
        return np.append(self.entries, sentinel)[indices] * is_found


class WordFeatures:
    """Hashed features: three n-grams per character, plus lexicon and affix features per word."""

    def __init__(self, vocabulary: Strings, lexicon: Lexicon):
        self._offsets = vocabulary.offsets
        chars = vocabulary.points.astype(np.uint64)
        first_idx = self._offsets[:-1]
        last_idx = self._offsets[1:] - 1
        prev_chars = np.roll(chars, 1)
        next_chars = np.roll(chars, -1)
        prev_chars[first_idx], next_chars[last_idx] = 0, 0
        bigrams = prev_chars << 21 | chars
        per_char = [chars, bigrams, bigrams << 21 | next_chars]

        per_word = [lexicon.look_up(vocabulary.hashes())]
        for anchor_idx, direction in ((first_idx, 1), (last_idx, -1)):
            affix = np.zeros(len(vocabulary), np.uint64)
            for depth in range(_AFFIX_LETTERS):
                char = chars.take(anchor_idx + direction * depth, mode="clip")
                affix = arrays.mix(affix + char * (depth <= last_idx - first_idx))
                per_word.append(affix)

        hashed = [
            _hash_feature(values, seed)
            for seed, values in enumerate(per_char + per_word)
        ]
        self._per_letter = hashed[: len(per_char)]
        self._per_word = hashed[len(per_char) :]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the emission score of each word for each language."""
        char_scores = sum(
            weights.take(features, axis=0) for features in self._per_letter
        )
        word_scores = sum(weights.take(features, axis=0) for features in self._per_word)
        return (
            arrays.reduce_segments(np.add, char_scores, self._offsets, 0) + word_scores
        )

    def gradient(self, score_grad: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of the emission scores to the feature weights."""
        features = np.concatenate(self._per_letter + self._per_word)
        word_ids = [arrays.owners(self._offsets)] * len(self._per_letter)
        word_ids = np.concatenate(
            word_ids + [np.arange(len(score_grad))] * len(self._per_word)
        )
        return _sum_by_group(
            features, (col[word_ids] for col in score_grad.T), 2**_FEATURE_BITS
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends only on the number of languages and the sample size."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Predict each text's dominant language, its expected word share and the language spans."""
        tokens = words.split_on_non_letters(texts)
        vocabulary, word_ids = tokens.strings.distinct()
        scores = (
            WordFeatures(vocabulary, self.lexicon)
            .scores(self.weights)
            .take(word_ids, axis=0)
        )
        marginals = Posterior(scores, tokens.offsets, self.transitions).marginals()

        expected = arrays.reduce_segments(
            np.add, marginals.astype(np.float64), tokens.offsets, 1
        )
        is_letter = words.is_letter(vocabulary.points)
        letter_counts = arrays.reduce_segments(np.add, is_letter, vocabulary.offsets, 0)
        is_known = (
            arrays.reduce_segments(np.add, letter_counts[word_ids], tokens.offsets, 0)
            > 0
        )
        is_known &= bool(self.languages)
        names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        return {
            "lang_pred": names.take(
                np.where(is_known, expected.argmax(axis=1), len(names) - 1)
            ),
            "score": is_known * expected.max(axis=1) / expected.sum(axis=1),
            "lang_spans": _build_language_spans(
                tokens, marginals.argmax(axis=1), names
            ),
        }


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_size: int = 1000,
    excerpt_chars: int = 800,
    epochs: int = 30,
) -> LanguageModel:
    """Train the CRF on excerpts of up to ``sample_size`` texts, sampled equally per language.

    Each excerpt has at most ``excerpt_chars`` characters and may come from anywhere in its text.
    Rows with a null text or language are ignored, and texts are deduplicated. If no examples
    remain, the model has no languages.
    """
    sample_df = stratified_sample(labelled, text, lang, sample_size)
    max_start = greatest(length("text") - excerpt_chars, lit(0)) + 1
    excerpt = substring("text", pmod(F.hash("text"), max_start) + 1, excerpt_chars)
    examples = sorted(
        sample_df.select(F.col("label").cast("string"), excerpt).collect()
    )
    languages, text_labels = np.unique(
        [label for label, _ in examples], return_inverse=True
    )

    tokens = words.split_on_non_letters(
        pa.array([excerpt for _, excerpt in examples], pa.string())
    )
    vocabulary, word_ids = tokens.strings.distinct()
    labels = text_labels[arrays.owners(tokens.offsets)]
    lexicon = _build_lexicon(vocabulary, word_ids, labels)
    order = _shuffle_word_runs(tokens.offsets)
    targets = np.eye(max(len(languages), 1), dtype=np.float32)[labels[order]]
    weights, transitions = _fit_crf(
        WordFeatures(vocabulary, lexicon), word_ids[order], targets, epochs
    )
    return LanguageModel(languages.tolist(), lexicon, weights, transitions)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict each word's language and add ``lang_pred``, ``score`` and ``lang_spans`` columns.

    ``lang_pred`` is the language with the largest expected share of the words, and ``score`` is
    that share. Ties go to the language that sorts first. ``lang_spans`` holds the character
    ranges of consecutive words with the same most likely language.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the
    model has no languages. Rows are labelled independently, without a shuffle. Existing columns
    with the same names as the output columns are overwritten.
    """
    return with_computed_columns(
        documents, sanitize_text(text), _PREDICTION_SCHEMA, model.predict
    )


def filter_by_language_share(
    documents: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose dominant language accounts for at least ``min_share`` of the words.

    Retained rows are unchanged, and texts without letters are dropped. If the model has no
    languages, it cannot score any text, so all rows are kept.
    """
    if not model.languages:
        return documents
    return filter_by_text(
        documents, text, lambda texts: model.predict(texts)["score"] >= min_share
    )


def _hash_feature(values: np.ndarray, seed: int) -> np.ndarray:
    multiplier = arrays.mix(np.array([seed]))[0] | np.uint64(1)
    return ((values + np.uint64(1)) * multiplier >> 64 - _FEATURE_BITS).view(np.int64)


def _sum_by_group(
    groups: np.ndarray, columns: Iterable[np.ndarray], min_length: int
) -> np.ndarray:
    return np.column_stack([np.bincount(groups, col, min_length) for col in columns])


def _build_lexicon(
    vocabulary: Strings, word_ids: np.ndarray, labels: np.ndarray
) -> Lexicon:
    entries = np.zeros(len(vocabulary), np.uint64)
    for label in np.unique(labels):
        counts = np.bincount(word_ids[labels == label], minlength=len(vocabulary))
        entries[counts >= _LEXICON_MIN_COUNT] ^= arrays.mix(np.array([label]))
    hashes = vocabulary.hashes()[entries != 0]
    entries = entries[entries != 0]
    return Lexicon(np.sort(hashes), entries[np.argsort(hashes)])


def _shuffle_word_runs(offsets: np.ndarray) -> np.ndarray:
    """Split texts into word runs of random length, shuffle the runs and return the word indices."""
    rng = np.random.default_rng(0)
    split_points = np.flatnonzero(rng.random(offsets[-1]) < 1 / _MEAN_RUN_WORDS)
    run_offsets = np.union1d(offsets, split_points)
    run_order = rng.permutation(len(run_offsets) - 1)
    return arrays.concat_ranges(run_offsets[run_order], np.diff(run_offsets)[run_order])


def _fit_crf(
    features: WordFeatures, word_ids: np.ndarray, targets: np.ndarray, epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the L2-regularised conditional likelihood with Adam. ``targets`` is one-hot."""
    offsets = np.append(np.arange(0, len(word_ids), _SEQUENCE_WORDS), len(word_ids))
    transition_starts = np.flatnonzero(np.arange(1, len(word_ids)) % _SEQUENCE_WORDS)
    observed_transitions = targets[transition_starts].T @ targets[transition_starts + 1]

    parameters = np.zeros(
        (2**_FEATURE_BITS + targets.shape[1], targets.shape[1]), np.float32
    )
    weights, transitions = np.split(parameters, [2**_FEATURE_BITS])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, epochs + 1):
        posterior = Posterior(
            features.scores(weights).take(word_ids, axis=0), offsets, transitions
        )
        score_grad = _sum_by_group(word_ids, (posterior.marginals() - targets).T, 0)
        transition_grad = posterior.transition_counts() - observed_transitions
        gradient = np.vstack(
            [features.gradient(score_grad), transition_grad], dtype=np.float32
        )
        gradient += _L2_PENALTY * parameters
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.9**step)) + 1
        parameters -= _LEARNING_RATE * first_moment / (1 - 0.8**step) / denominator
    return weights, transitions


def _build_language_spans(
    tokens: words.Words, labels: np.ndarray, names: pa.Array
) -> pa.Array:
    text_idx = arrays.owners(tokens.offsets)
    run_offsets = arrays.run_offsets(text_idx, labels)
    first_idx = run_offsets[:-1]
    last_idx = run_offsets[1:] - 1
    text_starts = tokens.text_offsets[text_idx[first_idx]]
    fields = {
        "start": pa.array(tokens.starts[first_idx] - text_starts, pa.int32()),
        "end": pa.array(tokens.ends[last_idx] - text_starts, pa.int32()),
        "lang": names.take(labels[first_idx]),
    }
    spans = pa.StructArray.from_arrays(fields.values(), list(fields))
    return arrays.to_list_array(spans, np.searchsorted(run_offsets, tokens.offsets))
