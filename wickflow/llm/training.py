"""Shared training utilities for the classifiers: bounded sampling of labelled texts and an optimiser."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.operators.skew import lookup_join
from wickflow.workspace import Scratch


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample: ``rows`` texts, ``text_bytes`` per text and ``total_bytes`` overall.

    If ``balanced``, rows are split about equally across labels where enough exist, so rare labels stay represented.
    """

    rows: int
    total_bytes: int
    text_bytes: int = 2**16
    balanced: bool = False


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits,
    doc_id: str,
    text: str,
) -> tuple[pa.Array, pa.Array]:
    """Sample whole texts and their labels by hash, so the result is independent of partitioning.

    Null labels, empty texts and ids missing from either table are excluded. Examples are
    deduplicated by text and label.
    """
    texts = docs.select(
        F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")
    )
    doc_labels = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
        .dropna()
        .distinct()
    )
    doc_labels = doc_labels.join(texts.select("id").distinct(), "id")
    sample_key = F.xxhash64("id", "label")
    text_size = F.octet_length("text")
    with Scratch() as scratch:
        if limits.balanced:
            doc_labels = scratch.table(doc_labels, "labels")
            label_counts = scratch.table(
                doc_labels.groupBy("label").count(), "label-counts"
            )
            doc_labels = lookup_join(
                doc_labels, label_counts, ["label"], "inner", spread_by=["id"]
            )
            # Approximate the row's rank within its label to avoid sorting a whole label in one task.
            sample_key = (sample_key / 2.0**64 + 0.5) * F.col("count")
        sampled_labels = doc_labels.orderBy(sample_key, "id").limit(limits.rows)
        examples = texts.where(text_size.between(1, limits.text_bytes)).join(
            F.broadcast(sampled_labels), "id"
        )
        examples = examples.select(
            F.xxhash64("text", "label").alias("draw"),
            text_size.alias("size"),
            "text",
            "label",
        )
        examples = scratch.table(examples.dropDuplicates(["draw"]), "examples")
        sizes = (
            examples.select("draw", "size").orderBy("draw").limit(limits.rows).toArrow()
        )
        sampled_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= limits.total_bytes
        ]
        sample = examples.where(
            F.col("draw") <= int(sampled_hashes[-1])
            if len(sampled_hashes)
            else F.lit(False)
        ).toArrow()
    sample = sample.sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba). Updates arrays in place, decaying the learning rate to zero over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one Adam update to each parameter from its gradient."""
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for parameter, gradient, exp_avg, exp_avg_sq in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            parameter -= (
                rate
                * exp_avg
                / (1 - 0.9**self._done)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._done)) + 1e-8)
            )
