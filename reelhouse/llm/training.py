"""Shared classifier training utilities: bounded sampling, fold assignment and optimizers."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.frames import select_keyed_texts


class LabelledSample(NamedTuple):
    """Full texts and their binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> LabelledSample:
    """Collect a reproducible random sample of labelled documents within the row and byte limits.

    Sampling shuffles only ids and lengths, and only the sampled texts are collected. Null text is
    treated as empty. Labels that are null, non-binary, conflicting or have no matching document are
    dropped, and rows are deduplicated.
    """
    value = F.col(label).cast("int")
    doc_labels = labels.where(value.isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.min(value).alias("label"), F.max(value).alias("highest")
    )
    texts = select_keyed_texts(docs)
    keys = ["doc_id", "text_key"]
    sizes = texts.select(
        *keys, F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    )
    eligible = sizes.where(F.col("size") <= max_bytes).distinct()
    eligible = eligible.join(
        doc_labels.where(F.col("label") == F.col("highest")), "doc_id"
    )
    candidates = (
        eligible.orderBy(F.xxhash64(F.lit(seed), *keys), *keys)
        .limit(max_rows)
        .collect()
    )
    totals = itertools.accumulate(row["size"] for row in candidates)
    selected = [
        row for row, total in zip(candidates, totals, strict=True) if total <= max_bytes
    ]

    columns = {
        c: pa.array([row[c] for row in selected], pa.int64()) for c in [*keys, "label"]
    }
    sample_keys = F.broadcast(docs.sparkSession.createDataFrame(pa.table(columns)))
    sample = (
        texts.join(sample_keys, keys)
        .distinct()
        .toArrow()
        .sort_by([(k, "ascending") for k in keys])
    )
    return LabelledSample(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, or zero if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(
        self, parameters: Sequence[np.ndarray], lr: float, n_steps: int
    ) -> None:
        self.parameters = parameters
        self.rate = lr
        self.n_steps = n_steps
        self.done = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self.rate * (1 - self.done / self.n_steps)
        self.done += 1
        lr *= (1 - 0.99**self.done) ** 0.5 / (1 - 0.9**self.done)
        state = zip(self.parameters, self.means, self.squares, gradients, strict=True)
        for parameter, first_moment, second_moment, gradient in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)


class SparseAdam:
    """Variant of ``Adam`` without momentum, for sparse row updates to an embedding table.

    Each row has a single second-moment estimate, which advances only on steps that update the row.
    """

    def __init__(self, table: np.ndarray, lr: float, n_steps: int) -> None:
        self.table = table
        self.rate = lr
        self.n_steps = n_steps
        self.done = 0
        self.squares, self.weights = np.zeros((2, len(table)), table.dtype)

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        lr = self.rate * (1 - self.done / self.n_steps)
        self.done += 1
        mean_sq_grads = np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
        squares = self.squares[rows] = 0.99 * self.squares[rows] + mean_sq_grads
        weights = self.weights[rows] = 0.99 * self.weights[rows] + 1
        step_sizes = lr / (np.sqrt(squares / weights) + 1e-8)
        self.table[rows] = (
            self.table.take(rows, axis=0) - step_sizes[:, None] * gradients
        )
