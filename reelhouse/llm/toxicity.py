"""Toxicity classifier that feeds averaged subword embeddings into a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with the
character n-grams of Bojanowski et al. (2017). Each text is a bag of hashed character n-grams, so an
unseen misspelling or inflection shares most of its embeddings with the known word. Each hash bucket
has an embedding, trained jointly with the softmax layer using sparse minibatch updates.

With few labels, most n-grams would only cause overfitting, so embeddings are regularized more
strongly when the n-gram's frequency is similar in both classes. N-grams too rare to be significant
individually are pooled, so the model can learn a wide range of insults from few examples of each.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelhouse.llm import arrays, training

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or bytes([byte]).isalnum() else ord(" ")
        for byte in arrays.LOWER_CASE
    ],
    np.uint8,
)

_NGRAM_BYTES = (4, 5, 6)
_BUCKET_BITS = 22
_DIMENSIONS = 8

# Smooth the mean with this many extra zero vectors so one unusual word can't dominate a very short
# text. The gain only rescales the means to a range that trains well.
_EXTRA_GRAMS, _GAIN = 1000, 500.0

# An n-gram's confidence is 0.5 at the chi-squared critical value for p = 0.001 (1 degree of freedom).
# Log ratios saturate beyond _FULL_CONTRAST. Every embedding has a scale of at least _LEAST_FREEDOM.
_HALF_EVIDENCE = 10.83
_FULL_CONTRAST = 3
_LEAST_FREEDOM = 0.002

# An n-gram can count several times per text, so a few texts can reveal an inflected insult's stem.
# These caps stop a repeated word or a single long text from dominating the counts.
_MOST_PER_WORD, _MOST_PER_TEXT = 2, 6

# A few long words alone can account for up to this many n-grams that occur only in toxic texts.
_SMOOTHING_NGRAMS = 100

_N_STEPS = 200
_TEXTS_PER_STEP = 128
_RATE = 0.06
_PENALTY = 0.02


class ToxicityModel(NamedTuple):
    """The ``embeddings`` of the sorted ``buckets`` seen in training, and a two-class softmax layer.

    Unseen buckets implicitly keep their initial zero embedding.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Minibatch(NamedTuple):
    """Sparse bags of n-grams: each text has ``sizes`` pairs of an index into ``used`` and a count.

    ``shares`` is the weight of a single n-gram in each text's mean embedding.
    """

    used: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    shares: np.ndarray
    labels: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 8000,
    max_bytes: int = 1 << 25,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents totalling at most ``max_bytes``.

    See ``training.collect_labelled_sample`` for which labels are valid. If none are, every score
    is 0.5.
    """
    return fit(
        training.collect_labelled_sample(
            docs, labels, label, max_rows, max_bytes, seed
        ),
        seed,
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability of label 1, based only on the full text.

    Null or empty text has a zero mean embedding. Rows are scored independently, so ids, duplicates
    and other columns have no effect, and empty input gives empty output. Very long texts are
    processed in overlapping chunks, so a task holds only a few copies of the text in memory.
    """
    scorer = _Scorer(model)
    return arrays.make_chunked_udf(lambda texts: pa.array(scorer(texts)), "double")(
        text
    )


def predict(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Return the toxicity score of each text in an Arrow array."""
    return _Scorer(model)(column)


class _Scorer:
    """Scores texts with the output layer pre-applied to each embedding (it commutes with the mean).

    Only the difference between the two logits matters, so tasks receive one scalar per bucket.
    """

    def __init__(self, model: ToxicityModel):
        self._buckets = model.buckets
        self._bias = float(np.diff(model.bias)[0])
        self._margins = model.embeddings @ np.diff(model.output)[:, 0]
        self._by_bucket = None

    def __call__(self, column: pa.Array) -> np.ndarray:
        if self._by_bucket is None:
            self._by_bucket = np.zeros(1 << _BUCKET_BITS, np.float32)
            self._by_bucket[self._buckets] = self._margins
        totals = np.zeros(len(column))
        ngram_counts = np.full(len(column), _EXTRA_GRAMS)
        for buckets, sizes in _iter_ngram_buckets(column):
            totals += _sum_segments(self._by_bucket[buckets].astype(np.float64), sizes)
            ngram_counts += sizes
        return training.sigmoid(_GAIN * totals / ngram_counts + self._bias)


def fit(sample: training.LabelledSample, seed: int = 0) -> ToxicityModel:
    """Fit the model by minimizing the regularized cross-entropy loss on the sample."""
    rng = np.random.default_rng(seed)
    buckets, bucket_scales = _compute_bucket_scales(sample)
    output = rng.normal(0, 0.1, (_DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0, training.prior_logit(sample.labels)], np.float32)
    # Each embedding is its bucket's scale times a vector; all vectors share the same L2 penalty.
    vectors = np.zeros((len(buckets), _DIMENSIONS), np.float32)
    batches = list(_iter_stratified_minibatches(sample, buckets, rng))
    decay = _PENALTY / max(len(sample.labels), 1)
    softmax_opt = training.Adam([output, bias], _RATE, _N_STEPS)
    vector_opt = training.SparseAdam(vectors, _RATE, _N_STEPS)
    for step in range(_N_STEPS if batches else 0):
        batch = batches[step % len(batches)]
        direction = np.diff(output)[:, 0]
        batch_vectors = vectors.take(batch.used, axis=0)
        scales = bucket_scales[batch.used]
        terms = batch.counts * (batch_vectors @ direction * scales).take(batch.places)
        margins = batch.shares * _sum_segments(terms, batch.sizes)
        errors = (training.sigmoid(margins + np.diff(bias)) - batch.labels) / len(
            batch.labels
        )
        weights = batch.counts * np.repeat(errors * batch.shares, batch.sizes)
        grads = scales * np.bincount(batch.places, weights, len(batch_vectors)).astype(
            np.float32
        )
        vector_opt.step(batch.used, np.outer(grads, direction) + decay * batch_vectors)
        signs = np.array([-1, 1])
        softmax_opt.step(
            [
                np.outer(grads @ batch_vectors, signs) + decay * output,
                errors.sum() * signs,
            ]
        )
    return ToxicityModel(buckets, vectors * bucket_scales[:, None], output, bias)


def _sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given sizes. Empty segments sum to zero."""
    totals = np.zeros(len(sizes), values.dtype)
    non_empty = sizes > 0
    totals[non_empty] = np.add.reduceat(
        values, arrays.sizes_to_bounds(sizes)[:-1][non_empty]
    )
    return totals


def _iter_ngram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-gram buckets for space-padded words, with the n-gram count per text."""
    texts = arrays.flatten(column)
    padded = np.insert(texts.data, np.repeat(texts.bounds, 2)[1:-1], ord(" "))
    bounds = texts.bounds + 2 * np.arange(len(texts.bounds))
    for offset in range(0, len(padded), 2 * arrays.PIECE_BYTES):
        data = _NORMALIZATION_TABLE[
            padded[offset : offset + 2 * arrays.PIECE_BYTES + max(_NGRAM_BYTES)]
        ]
        windows = arrays.sliding_uint64(data)
        is_letter = data != ord(" ")
        within_word = np.ones(len(data), bool)
        for length in range(3, max(_NGRAM_BYTES) + 1):
            within_word = within_word[:-1] & is_letter[length - 2 :]
            if length in _NGRAM_BYTES:
                starts = np.flatnonzero(within_word[: 2 * arrays.PIECE_BYTES])
                ngrams = windows[starts] & np.uint64(256**length - 1)
                yield hash_to_buckets(ngrams), np.diff(
                    np.searchsorted(starts, bounds - offset)
                )


def hash_to_buckets(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams, encoded as little-endian integers, to bucket ids."""
    return (arrays.mix64(arrays.mix64(ngrams)) >> np.uint64(64 - _BUCKET_BITS)).view(
        np.int64
    )


def _iter_ngram_counts(
    column: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row index, bucket and count of each text's distinct n-grams, in batches of texts."""
    for chunk in arrays.slice_by_text_size(column):
        rows = np.arange(chunk.start, chunk.stop) << _BUCKET_BITS
        keys = [
            np.repeat(rows, sizes) | buckets
            for buckets, sizes in _iter_ngram_buckets(column[chunk])
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield unique_keys >> _BUCKET_BITS, unique_keys & (1 << _BUCKET_BITS) - 1, counts


def _iter_stratified_minibatches(
    sample: training.LabelledSample, buckets: np.ndarray, rng: np.random.Generator
) -> Iterator[_Minibatch]:
    """Split the sample into random minibatches, stratified by label."""
    bucket_to_id = np.zeros(1 << _BUCKET_BITS, np.int32)
    bucket_to_id[buckets] = np.arange(len(buckets))
    order = np.lexsort([rng.random(len(sample.labels)), sample.labels])
    n_batches = -(-len(order) // _TEXTS_PER_STEP)
    for indices in (order[start::n_batches] for start in range(n_batches)):
        rows, ids, counts = map(
            np.concatenate, zip(*_iter_ngram_counts(sample.texts.take(indices)))
        )
        ids = bucket_to_id[ids]
        is_used = np.zeros(len(buckets), bool)
        is_used[ids] = True
        used_ids = np.flatnonzero(is_used).astype(np.int32)
        positions = (np.cumsum(is_used) - 1).astype(np.min_scalar_type(len(used_ids)))[
            ids
        ]
        weights = _GAIN / (np.bincount(rows, counts, len(indices)) + _EXTRA_GRAMS)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        sizes = np.bincount(rows, minlength=len(indices))
        labels = sample.labels[indices]
        yield _Minibatch(used_ids, positions, counts, sizes, weights, labels)


def _normalize_and_cap_repeats(column: pa.Array) -> pa.Array:
    """Normalize each text and keep at most ``_MOST_PER_WORD`` occurrences of each word."""

    def normalize_text(text: bytes | None) -> bytes:
        counts = Counter(
            (text or b"").translate(_NORMALIZATION_TABLE.tobytes()).split()
        ).items()
        return b"".join(
            (word + b" ") * min(count, _MOST_PER_WORD) for word, count in counts
        )

    return pa.array(
        map(normalize_text, column.cast(pa.large_binary()).to_pylist()), pa.binary()
    )


def _compute_bucket_scales(
    sample: training.LabelledSample,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's buckets and their scales. A larger scale means weaker regularization.

    The scale grows with the log ratio of the bucket's class frequencies, as in Wang and Manning,
    "Baselines and Bigrams" (2012), and with its significance under a likelihood-ratio test (G-test).
    """
    term_freqs, doc_freqs = np.zeros((2, 2, 1 << _BUCKET_BITS), np.int32)
    for rows, buckets, counts in _iter_ngram_counts(
        _normalize_and_cap_repeats(sample.texts)
    ):
        indices = sample.labels[rows] << _BUCKET_BITS | buckets
        np.add.at(
            term_freqs.ravel(),
            indices,
            np.minimum(counts, _MOST_PER_TEXT).astype(np.int32),
        )
        np.add.at(doc_freqs.ravel(), indices, np.int32(1))
    seen = np.flatnonzero(term_freqs.any(axis=0)).astype(np.int32)
    counts = term_freqs[:, seen]
    totals = term_freqs.sum(axis=1, keepdims=True)
    expected = counts.sum(axis=0) * np.maximum(totals, 1) / max(totals.sum(), 1)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    log_ratio = np.abs(
        np.diff(np.log(counts / expected + 1 / counts.sum(axis=0)), axis=0)[0]
    )
    confidence = 1 - 1 / (1 + (g_statistic / _HALF_EVIDENCE) ** 3)
    scales = np.maximum(
        confidence * np.tanh(log_ratio / _FULL_CONTRAST),
        _estimate_toxic_only_confidence(doc_freqs[:, seen]),
    )
    return seen, (_LEAST_FREEDOM + scales).astype(np.float32)


def _estimate_toxic_only_confidence(doc_freqs: np.ndarray) -> np.ndarray:
    """Estimate the probability that each bucket seen only in toxic texts is a true signal.

    Among toxic-only buckets with the same document frequency, this is the fraction in excess of
    what random labels would give: one minus the local false discovery rate of Efron et al. (2001).
    """
    n_docs = doc_freqs.sum(axis=0)
    is_only_toxic = doc_freqs[0] == 0
    n_buckets = np.bincount(n_docs)
    observed = np.bincount(n_docs, is_only_toxic)
    toxic_fraction = doc_freqs[1].sum() / max(doc_freqs.sum(), 1)
    expected = (
        n_buckets * toxic_fraction ** np.arange(len(n_buckets)) + _SMOOTHING_NGRAMS
    )
    return is_only_toxic * (1 - expected / np.maximum(observed, expected))[n_docs]
