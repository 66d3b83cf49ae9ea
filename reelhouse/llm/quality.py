"""A quality classifier implemented as a byte-level convolutional network in NumPy.

Each text is split into overlapping chunks. Each chunk is convolved with learned filters and
max-pooled, and the pooled values are averaged over all chunks and fed to a logistic unit. Every
part of a text therefore contributes, and length alone doesn't affect the score.

A filter's receptive field is too small to detect repeated words, so each input byte also carries
a flag indicating whether the four-byte sequence starting there occurred shortly before.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays, training
from reelhouse.llm.arrays import FlatTexts

_CHUNK, _STRIDE = 128, 120
_WIDTH, _N_FILTERS = 5, 16
_MAX_REPEAT_DISTANCE = 20
_PADDING = 512
_CHUNKS_PER_BATCH = 128

_N_STEPS = 300
_DOCS_PER_STEP = 64
_CHUNKS_PER_DOC = 4
_RATE, _DECAY = 0.02, 0.002


class QualityModel(NamedTuple):
    """The network's weights; ``filters`` is indexed by kernel position, input symbol and filter."""

    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 5000,
    max_bytes: int = 1 << 24,
    seed: int = 0,
) -> QualityModel:
    """Train the network on up to ``max_rows`` labelled documents totalling at most ``max_bytes``.

    See ``training.collect_labelled_sample`` for which labels are used. If there are none, every
    score is 0.5.
    """
    return fit(
        training.collect_labelled_sample(
            docs, labels, label, max_rows, max_bytes, seed
        ),
        seed,
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability of label 1, based only on the full text. Null is treated as empty.

    Long texts are convolved in batches of chunks; the chunks use 8x the text's size in memory.
    """
    return arrays.make_chunked_udf(
        lambda column: pa.array(predict(model, column)), "double"
    )(text)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving all columns.

    Rows are scored independently, so null or duplicate ids have no effect. An empty input
    produces an empty result.
    """
    scored = docs.select(
        F.struct("*").alias("row"), quality_score("text", model).alias("score")
    )
    return scored.where(F.col("score") >= threshold).select("row.*")


def fit(sample: training.LabelledSample, seed: int = 0) -> QualityModel:
    """Minimise the log loss. Each step estimates a text's mean features from sampled chunks."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.05, (_WIDTH, _PADDING + 1, _N_FILTERS)).astype(np.float32),
        np.zeros(_N_FILTERS, np.float32),
        np.array([training.prior_logit(sample.labels)], np.float32),
    )
    if not len(sample.labels):
        return model
    model.output[:] = np.resize([0.3, -0.3], _N_FILTERS)
    batches = [
        _chunk_texts(arrays.flatten(sample.texts[s]))
        for s in arrays.slice_by_text_size(sample.texts)
    ]
    chunks, counts = (np.concatenate(parts) for parts in zip(*batches, strict=True))
    offsets = arrays.sizes_to_bounds(counts)
    optimizer = training.Adam(model, _RATE, _N_STEPS)
    for _ in range(_N_STEPS):
        rows = rng.integers(len(counts), size=_DOCS_PER_STEP)
        chunk_indices = rng.integers(
            counts[rows, None], size=(len(rows), _CHUNKS_PER_DOC)
        )
        optimizer.step(
            compute_gradients(
                model, chunks[offsets[rows, None] + chunk_indices], sample.labels[rows]
            )
        )
    return model


def compute_gradients(
    model: QualityModel, chunks: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients of the L2-regularised mean log loss, given equal chunk counts per text."""
    n_texts, chunks_per_text = chunks.shape[:2]
    chunks = chunks.reshape(-1, _CHUNK)
    responses = _convolve(model, chunks)
    max_positions = responses.argmax(axis=0)
    pooled = np.maximum(
        np.take_along_axis(responses, max_positions[None], axis=0)[0], 0
    )
    features = pooled.reshape(n_texts, chunks_per_text, -1).mean(axis=1)
    errors = (training.sigmoid(features @ model.output + model.bias) - labels) / n_texts
    response_grads = (
        np.repeat(errors / chunks_per_text, chunks_per_text)[:, None]
        * model.output
        * (pooled > 0)
    )
    filter_grads = _DECAY * model.filters
    for tap in range(_WIDTH):
        symbols = np.take_along_axis(chunks, max_positions + tap, axis=1)
        np.add.at(filter_grads[tap], (symbols, np.arange(_N_FILTERS)), response_grads)
    return [
        filter_grads,
        errors @ features + _DECAY * model.output,
        errors.sum(keepdims=True),
    ]


def predict(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Return the quality score of each text in the column."""
    chunks, counts = _chunk_texts(arrays.flatten(column))
    logits = np.zeros(len(chunks))
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
        pooled = np.maximum(_convolve(model, chunks[batch_slice]).max(axis=0), 0)
        logits[batch_slice] = (pooled.astype(np.float64) * model.output).sum(axis=1)
    mean_logits = np.add.reduceat(logits, arrays.sizes_to_bounds(counts)[:-1]) / counts
    return training.sigmoid(mean_logits + model.bias[0])


def _convolve(model: QualityModel, chunks: np.ndarray) -> np.ndarray:
    """Return filter responses indexed by position, chunk and filter.

    The input is one-hot, so each product reduces to a table lookup.
    """
    symbols = chunks.T.astype(np.intp, order="C")
    n_positions = _CHUNK - _WIDTH + 1
    responses = model.filters[0].take(symbols[:n_positions], axis=0)
    for tap in range(1, _WIDTH):
        responses += model.filters[tap].take(symbols[tap : tap + n_positions], axis=0)
    return responses


def _chunk_texts(texts: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the chunk count per text. A text's last chunk is aligned to its end."""
    sizes = np.diff(texts.bounds)
    last_starts = np.maximum(sizes - _CHUNK, 0)
    counts = -(-last_starts // _STRIDE) + 1
    rows, chunk_indices = arrays.expand_ranges(np.zeros_like(counts), counts)
    starts = texts.bounds[rows] + np.minimum(chunk_indices * _STRIDE, last_starts[rows])
    symbols = np.concatenate([_encode_symbols(texts), np.zeros(_CHUNK, np.uint16)])
    chunks = np.lib.stride_tricks.sliding_window_view(symbols, _CHUNK)[starts]
    to_pad = np.flatnonzero(sizes[rows] < _CHUNK)
    chunks[to_pad] = np.where(
        np.arange(_CHUNK) < sizes[rows[to_pad], None], chunks[to_pad], _PADDING
    )
    return chunks, counts


def _encode_symbols(texts: FlatTexts) -> np.ndarray:
    """Encode bytes, adding 256 where a recently seen 4-gram starts, except near text boundaries."""
    ngrams = arrays.sliding_uint64(texts.data).astype(np.uint32)
    is_repeat = np.zeros(len(ngrams), bool)
    for lag in range(1, _MAX_REPEAT_DISTANCE + 1):
        is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
    edges = (texts.bounds[:, None] + np.arange(-3, _MAX_REPEAT_DISTANCE)).ravel()
    is_repeat[edges[(edges >= 0) & (edges < len(is_repeat))]] = False
    return texts.data + (is_repeat.astype(np.uint16) << 8)
