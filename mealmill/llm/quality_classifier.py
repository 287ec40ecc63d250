"""Multiple-instance quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. Passages are encoded, pooled with gated attention, and the pooled encoding is
scored (Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mealmill.llm.labelled import SampleBounds, sample_labelled_documents, sigmoid
from mealmill.llm.words import (
    Runs,
    combine_hashes,
    hash_strings,
    in_repeated_window,
    is_run_start,
    is_repeated,
    sizes_to_offsets,
    apply_text_udf,
    split_words,
    text_bytes,
    iter_text_slices,
)

PASSAGE_WORDS = 64
WORD_BUCKETS = 128
MAX_WORD_LENGTH = 15
ENCODING_WIDTH = 32
ATTENTION_WIDTH = 16
TRAINING_STEPS = 800
BAGS_PER_STEP = 32
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class _ForwardPass(NamedTuple):
    """Forward-pass activations. The first four fields are per passage and the last two are per bag."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionModel(NamedTuple):
    """Network weights. Input bags are :class:`Runs` with one feature row per passage."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def forward(self, bags: Runs) -> _ForwardPass:
        starts = bags.offsets[:-1]
        bag_indices = bags.owners
        encodings = np.tanh(bags.values @ self.encoder)
        contents = np.tanh(encodings @ self.content)
        gates = sigmoid(encodings @ self.gate)
        attention_logits = (contents * gates) @ self.focus
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, starts)[bag_indices]
        )
        attention = exp_logits / bags.sums(exp_logits)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        return _ForwardPass(
            encodings,
            contents,
            gates,
            attention,
            pooled,
            sigmoid(pooled @ self.output + self.bias),
        )

    def gradient(self, bags: Runs, labels: np.ndarray) -> "AttentionModel":
        """Return the gradient of the bags' mean logistic loss with respect to each weight."""
        encodings, contents, gates, attention, pooled, scores = self.forward(bags)
        errors = (scores - labels) / len(labels)
        passage_errors = errors[bags.owners] * attention
        d_attention_logits = passage_errors * (
            (encodings - pooled[bags.owners]) @ self.output
        )
        d_gated = np.outer(d_attention_logits, self.focus)
        d_content = d_gated * gates * (1 - contents**2)
        d_gate = d_gated * contents * gates * (1 - gates)
        d_encodings = (
            np.outer(passage_errors, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        return AttentionModel(
            encoder=bags.values.T @ (d_encodings * (1 - encodings**2)),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            focus=(contents * gates).T @ d_attention_logits,
            output=pooled.T @ errors,
            bias=errors.sum(keepdims=True),
        )


def fit_attention_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> AttentionModel:
    """Fit a model that predicts ``labels.quality`` from text, using a bounded sample of the labelled documents.

    If there are no labelled documents, the model always scores 0.5.
    """
    return train_attention_model(*sample_labelled_documents(docs, labels, bounds))


def train_attention_model(texts: pa.Array, labels: np.ndarray) -> AttentionModel:
    """Train on in-memory texts for :func:`fit_attention_model`, using Adam with linear learning rate decay to zero."""
    bags = [
        bag
        for text_slice in iter_text_slices(texts)
        for bag in extract_passage_features(text_slice).each()
    ]
    rng = np.random.default_rng(0)
    model = _init_model(extract_passage_features(pa.array([""])).values.shape[1], rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1 if bags else 0):
        indices = rng.integers(len(bags), size=BAGS_PER_STEP)
        batch = Runs(
            np.concatenate([bags[i] for i in indices]),
            sizes_to_offsets([len(bags[i]) for i in indices]),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            model, model.gradient(batch, labels[indices]), exp_avgs, exp_avg_sqs
        ):
            grad += WEIGHT_DECAY * weights
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a quality ``score`` in [0, 1] (higher is better) and per-passage ``attention`` weights to each row.

    Scores depend only on the text, so duplicate rows get the same score. Text that is null or has no words is treated
    as a single empty passage.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        bags = extract_passage_features(texts)
        result = model.forward(bags)
        attention = pa.ListArray.from_arrays(
            bags.offsets.astype(np.int32), result.attention.astype(np.float32)
        )
        # Round the scores because the low-order bits of a matrix product depend on the other rows in the batch.
        return pa.StructArray.from_arrays(
            [result.scores.round(9), attention], ["score", "attention"]
        )

    prediction = apply_text_udf(score_batch, "score double, attention array<float>")
    return docs.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )


def extract_passage_features(texts: pa.Array) -> Runs:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and compute their features in [0, 1].

    The features are square roots of the normalised byte, word-bucket and word-length histograms, three word repetition
    ratios, the passage length relative to ``PASSAGE_WORDS``, and a constant bias term.
    """
    word_lists = split_words(texts)
    words = hash_strings(word_lists)
    word_bytes = text_bytes(word_lists.flatten())
    passage_counts = np.maximum(-(-words.sizes // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    doc_indices = words.owners
    passage_ids = (
        offsets[doc_indices]
        + words.positions * passage_counts[doc_indices] // words.sizes[doc_indices]
    )
    passage_sizes = np.bincount(passage_ids, minlength=offsets[-1])

    def sqrt_histogram(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = (
            np.bincount(rows * n_bins + bins, minlength=offsets[-1] * n_bins)
            .reshape(-1, n_bins)
            .astype(np.float32)
        )
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            passage_ids[mask], minlength=offsets[-1]
        ) / passage_sizes.clip(1)

    histograms = [
        sqrt_histogram(
            np.repeat(passage_ids, word_bytes.sizes), word_bytes.values, 256
        ),
        sqrt_histogram(
            passage_ids, words.values.view(np.int64) & (WORD_BUCKETS - 1), WORD_BUCKETS
        ),
        sqrt_histogram(
            passage_ids, word_bytes.sizes.clip(max=MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
        ),
    ]
    scalar_features = [
        word_fraction(~is_run_start(words.values, passage_ids)),
        word_fraction(
            is_repeated(combine_hashes(words.values, passage_ids.view(np.uint64)))
        ),
        word_fraction(in_repeated_window(words, 3)),
        passage_sizes / PASSAGE_WORDS,
        np.ones(len(passage_sizes)),
    ]
    return Runs(
        np.hstack([*histograms, np.column_stack(scalar_features)], dtype=np.float32),
        offsets,
    )


def _init_model(n_features: int, rng: np.random.Generator) -> AttentionModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return AttentionModel(
        encoder=init_weights(n_features, ENCODING_WIDTH),
        content=init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
        gate=init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
        focus=init_weights(ATTENTION_WIDTH),
        output=np.zeros(ENCODING_WIDTH),
        bias=np.zeros(1),
    )
