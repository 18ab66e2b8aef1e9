"""Shared classifier utilities: deterministic folds, size-bounded labelled sampling and the Adam optimizer."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.texts import sanitized_text
from trackmill.workspace import temporary_copy


class Examples(NamedTuple):
    """Untruncated texts with binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray

    def balanced_batches(
        self, n_batches: int, per_label: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Return class-balanced batches of example indices, cycling through each class and reshuffling every epoch."""
        n_samples, samples = n_batches * per_label, []
        for label in np.unique(self.labels):
            class_indices = np.flatnonzero(self.labels == label)
            epochs = [
                rng.permutation(class_indices)
                for _ in range(n_samples // len(class_indices) + 1)
            ]
            samples.append(
                np.concatenate(epochs)[:n_samples].reshape(n_batches, per_label)
            )
        return iter(np.hstack(samples) if samples else [])


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015).

    Updates parameter arrays in place. Each has its own learning rate, which decays linearly to zero over ``n_steps``.
    """

    def __init__(
        self,
        params: Sequence[np.ndarray],
        learning_rates: Sequence[np.ndarray | float],
        n_steps: int,
    ):
        self._state = [
            (param, lr, np.zeros_like(param), np.zeros_like(param))
            for param, lr in zip(params, learning_rates)
        ]
        self._n_steps, self._step = n_steps, 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        decay = 1 - self._step / self._n_steps
        self._step += 1
        bias_correction = (1 - 0.99**self._step) ** 0.5 / (1 - 0.9**self._step)
        for (param, lr, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                lr
                * decay
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int
) -> Examples:
    """Return a reproducible random sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The sample has at most ``max_per_label`` documents per label and ``max_bytes`` of text; texts are never truncated.
    Null ids and labels are ignored. Duplicate ids are collapsed to their maximum label and text.
    """
    spark = docs.sparkSession
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    negative, positive = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for label in (0, 1)
    )
    candidates = (
        docs.select("doc_id", "text")
        .join(F.broadcast(negative.union(positive)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitized_text()).alias("text"))
    )
    with temporary_copy(spark, candidates) as materialized:
        sizes = materialized.select(
            F.xxhash64("doc_id"), "doc_id", F.octet_length("text")
        ).collect()
        selected_ids, remaining_bytes = [], max_bytes
        for _, doc_id, n_bytes in sorted(sizes):
            if n_bytes <= remaining_bytes:
                selected_ids.append(doc_id)
                remaining_bytes -= n_bytes
        selected_ids_df = spark.createDataFrame(
            pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
        )
        sample = (
            materialized.join(F.broadcast(selected_ids_df), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
    return Examples(sample["text"].combine_chunks(), sample["label"].to_numpy())
