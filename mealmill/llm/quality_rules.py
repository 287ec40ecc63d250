"""Quality rules: fixed length and repetition thresholds, followed by a calibrated logistic regression on n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mealmill.llm.corpus import ASCII_WHITESPACE
from mealmill.llm.labelled import SampleBounds, sample_labelled_documents, sigmoid
from mealmill.llm.words import (
    Runs,
    combine_hashes,
    hash_strings,
    in_repeated_window,
    is_byte_in,
    sizes_to_offsets,
    apply_text_udf,
    split_words,
    text_bytes,
    iter_text_slices,
    hash_windows,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
WORD_NGRAM_SIZES = (1, 2)
MAX_CHAR_NGRAM_SIZE = 3
# Lowercase letters and non-ASCII characters fall into an implicit default class. Later classes take precedence.
CHARACTER_CLASSES = (ascii_uppercase, digits, ASCII_WHITESPACE, punctuation, ".,'")
FEATURE_BITS = 18
NUM_FOLDS = 3
UPDATES_PER_FOLD = 12_000
LEARNING_RATE = 8.0

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# 2**32 divided by the golden ratio, the standard constant for 32-bit multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum percentage of repeated words and minimum quality probability for a document."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def fails_base(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class NgramModel:
    """Logistic quality model whose log-odds are ``bias`` plus the mean of a text's ``weights`` for each n-gram type."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array, words: Runs) -> np.ndarray:
        means = (
            ngrams.sums(self.weights.take(ngrams.values)) / ngrams.sizes.clip(1)
            for ngrams in _hash_ngrams(texts, words)
        )
        return sigmoid(self.bias + sum(means))


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    bounds: SampleBounds = SampleBounds(),
) -> NgramModel:
    """Fit a model that predicts ``labels.quality``, using a bounded sample of the labelled documents.

    The model only affects documents that pass the base rules, so it is trained on those alone. The per-fold models are
    averaged, then calibrated on out-of-fold predictions with Platt scaling (Platt, "Probabilistic Outputs for Support
    Vector Machines", 1999). If the sample does not contain both classes, the model always predicts 0.5.
    """
    return train_ngram_model(
        *sample_labelled_documents(docs, labels, bounds), thresholds
    )


def train_ngram_model(
    texts: pa.Array,
    labels: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> NgramModel:
    """Train on in-memory texts. See :func:`fit_ngram_model` for details."""
    vectors, pass_masks = [], []
    for text_slice in iter_text_slices(texts):
        pass_masks.append(
            ~thresholds.fails_base(
                _compute_metrics(text_slice, hash_strings(split_words(text_slice)))
            )
        )
        vectors += _vectorize(text_slice.filter(pass_masks[-1]))
    labels = labels[np.concatenate(pass_masks)]
    if len(set(labels)) < 2:
        return NgramModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)

    folds = np.argsort(np.argsort(labels, kind="stable")) % NUM_FOLDS
    models = [
        _train_sgd(vectors, labels, np.flatnonzero(folds != fold))
        for fold in range(NUM_FOLDS)
    ]
    oof_margins = [
        models[fold].bias + models[fold].weights[indices] @ freqs
        for fold, (indices, freqs) in zip(folds, vectors)
    ]
    slope, intercept = _calibrate(np.array(oof_margins, np.float64), labels)
    weights = np.mean([model.weights for model in models], axis=0)
    bias = np.mean([model.bias for model in models])
    return NgramModel(
        (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and ``probability`` to each row, based only on its text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts occurrences of ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in repeated trigrams.
    ``base_failed`` is true for text that is too short (including null or empty) or too repetitive. Other rows are
    ``kept`` if their probability meets the threshold.
    """

    def evaluate_batch(texts: pa.Array) -> pa.StructArray:
        words = hash_strings(split_words(texts))
        columns = _compute_metrics(texts, words)
        base_failed = thresholds.fails_base(columns)
        probability = model.probabilities(texts, words)
        keep_mask = ~base_failed & (probability >= thresholds.min_probability)
        columns |= {
            "base_failed": base_failed,
            "kept": keep_mask,
            "probability": probability,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    types = dict.fromkeys(METRIC_COLUMNS, "bigint") | {
        "base_failed": "boolean",
        "kept": "boolean",
        "probability": "double",
    }
    result = apply_text_udf(
        evaluate_batch,
        ", ".join(f"{name} {data_type}" for name, data_type in types.items()),
    )
    return docs.withColumns({name: result[name] for name in types})


def _count_bytes(data: Runs, characters: str) -> np.ndarray:
    return data.where(is_byte_in(data.values, characters.encode())).sizes


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = hash_strings(line_lists).where(
        pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten())).to_numpy() > 0
    )
    _, first_indices = np.unique(
        combine_hashes(lines.values, lines.owners.view(np.uint64)), return_index=True
    )
    return lines.sizes - np.bincount(lines.owners[first_indices], minlength=len(texts))


def _compute_metrics(texts: pa.Array, words: Runs) -> dict[str, np.ndarray]:
    data = text_bytes(texts)
    return {
        "n_words": words.sizes,
        "word_chars": pc.utf8_length(texts).to_numpy()
        - _count_bytes(data, ASCII_WHITESPACE),
        "n_symbols": _count_bytes(data, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": words.sums(in_repeated_window(words, REPEAT_WINDOW)),
    }


def _hash_ngrams(texts: pa.Array, words: Runs) -> Iterator[Runs]:
    """Yield feature indices per n-gram type, one per word or character. N-grams are truncated at the end of a text."""
    for ngram_size in WORD_NGRAM_SIZES:
        yield Runs(
            (hash_windows(words, ngram_size) >> np.uint64(64 - FEATURE_BITS)).astype(
                np.uint32
            ),
            words.offsets,
        )

    code_points = np.frombuffer(
        text_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    yield from _hash_char_ngrams(code_points, offsets)
    # Character-class n-grams let the model generalise from one symbol to others when labels are scarce.
    class_lookup = np.zeros(129, np.uint32)
    for class_id, members in enumerate(CHARACTER_CLASSES, start=2):
        class_lookup[list(members.encode())] = class_id << 24
    yield list(_hash_char_ngrams(class_lookup.take(code_points, mode="clip"), offsets))[
        -1
    ]


def _hash_char_ngrams(characters: np.ndarray, offsets: np.ndarray) -> Iterator[Runs]:
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for _ in range(MAX_CHAR_NGRAM_SIZE):
        hashes[offsets] = 1
        hashes[:-1] = (characters + hashes[1:]) * _HASH_MULTIPLIER
        yield Runs(hashes[:-1] >> np.uint32(32 - FEATURE_BITS), offsets)


def _vectorize(texts: pa.Array) -> list[_SparseVector]:
    """Convert each text to a sparse vector of feature indices and frequencies, normalised per n-gram type."""
    vectors = []
    for ngrams_by_type in zip(
        *(
            ngrams.each()
            for ngrams in _hash_ngrams(texts, hash_strings(split_words(texts)))
        )
    ):
        indices, counts = zip(
            *(np.unique(ngrams, return_counts=True) for ngrams in ngrams_by_type)
        )
        freqs = [count / max(count.sum(), 1) for count in counts]
        vectors.append(
            (np.concatenate(indices), np.concatenate(freqs, dtype=np.float32))
        )
    return vectors


def _train_sgd(
    vectors: list[_SparseVector], labels: np.ndarray, train_rows: np.ndarray
) -> NgramModel:
    """Minimise the logistic loss using stochastic gradient descent with linear learning rate decay to zero.

    Sampling is class-balanced; calibration later restores the true class prior.
    """
    sample_weights = 1 / np.bincount(labels[train_rows])[labels[train_rows]]
    sampled_rows = np.random.default_rng(0).choice(
        train_rows, UPDATES_PER_FOLD, p=sample_weights / sample_weights.sum()
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    for row, learning_rate in zip(
        sampled_rows, np.linspace(LEARNING_RATE, 0, UPDATES_PER_FOLD)
    ):
        indices, freqs = vectors[row]
        step = np.float32(
            learning_rate
            * (labels[row] - sigmoid(bias + weights.take(indices) @ freqs))
        )
        np.add.at(weights, indices, step * freqs)
        bias += step / LEARNING_RATE
    return NgramModel(weights, bias)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on smoothed labels and return the slope and intercept that map margins to log-odds."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    while True:
        predicted = sigmoid(design @ params)
        hessian = design.T * (predicted * (1 - predicted)) @ design
        newton_step = np.linalg.pinv(hessian) @ design.T @ (targets - predicted)
        next_params = min(
            (params + newton_step / 2**halvings for halvings in range(10)), key=loss
        )
        if not loss(params) - loss(next_params) > 1e-9:
            return params
        params = next_params
