"""Size-bounded sampling of labelled documents for training the quality models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from mealmill.llm.corpus import sanitize_text
from mealmill.sources.scratch import materialize


@dataclass(frozen=True)
class SampleBounds:
    """Limits on a sample's count of ``documents``, total text size (``total_bytes``) and size per text (``document_bytes``).

    These apply only to training. Every document is still scored in full.
    """

    documents: int = 4000
    total_bytes: int = 12 << 20
    document_bytes: int = 1 << 20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> tuple[pa.Array, np.ndarray]:
    """Return full texts and their ``quality`` labels (0 or 1), sampled and ordered by a hash of ``doc_id``.

    Invalid or null labels and labels for unknown documents are ignored. If an ID has multiple labels or texts, the
    minimum is used.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(*sort_keys).limit(bounds.documents)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", sanitize_text())
    )
    eligible = texts.where(octet_length("text") <= bounds.document_bytes)
    candidates = materialize(
        eligible.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    sizes = candidates.select(
        "doc_id",
        F.sum(octet_length("text"))
        .over(Window.orderBy(*sort_keys))
        .alias("bytes_so_far"),
    )
    within_budget = candidates.join(
        broadcast(sizes.where(col("bytes_so_far") <= bounds.total_bytes)), "doc_id"
    )
    sample = within_budget.toArrow().sort_by(
        [("bytes_so_far", "ascending"), ("doc_id", "ascending")]
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
