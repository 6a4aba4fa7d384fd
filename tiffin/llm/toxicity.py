"""Toxicity scoring with a bidirectional gated recurrent network over word and character features.

Each word is represented by its own embedding concatenated with the max-pooled embeddings of its
character n-grams, so out-of-vocabulary words still carry signal. The network scores overlapping
windows that cover the whole text, and a text's score is its maximum window score. A single abusive
passage is therefore not diluted by a long text around it.

Labels apply to texts, not windows. Training alternates between finding each text's highest-scoring window
and fitting the network to those windows. A small sample is not enough to learn embeddings from scratch, so
two of their dimensions are derived from counts instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tiffin.llm import recurrent
from tiffin.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_chunk_slices,
    reduce_rows,
    take_rows,
)
from tiffin.llm.sketches import build_shingle_sets
from tiffin.llm.tasks import release_memory, make_text_udf
from tiffin.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    iter_char_ngrams,
    concat_tokenized_texts,
    split_words,
    hash_words,
)
from tiffin.operators.frames import create_small_df, union_by_name
from tiffin.sources.scratch import materialize

# Character n-grams are extracted at every position in a word, plus longer prefixes to capture stems.
_INNER_GRAMS, _LONGEST_STEM = (4, 5), 9
_LABEL_NOISE_RATE = 0.05
_REPETITION_RATE = 0.15
_WINDOW_BATCH_SIZE = 1024
_WORD_BATCH_SIZE = 10_000
_SAMPLE_BATCH_BYTES = 512 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at ``max_examples`` whole texts and ``max_bytes``, half per class."""

    max_examples: int = 6000
    max_bytes: int = 12 * 1024**2
    window: int = 32
    stride: int = 24
    learned_dimensions: int = 2
    hidden_size: int = 8
    # Minimum document frequency in the sample for a word or n-gram to get an embedding.
    least_texts: int = 2
    alternations: int = 2
    steps: int = 150
    batch_size: int = 96
    learning_rate: float = 0.02
    seed: int = 0


class _Windows:
    """Sliding windows over a batch of texts. A text's last window is aligned to its end; a text without words has none."""

    def __init__(self, words: TokenizedTexts, length: int, stride: int):
        word_counts = np.diff(words.bounds)
        last_start = np.maximum(word_counts - length, 0)
        self.bounds = lengths_to_offsets(-(-last_start // stride) + (word_counts > 0))
        self.text = offsets_to_row_indices(self.bounds)
        offset = (np.arange(len(self.text)) - self.bounds[self.text]) * stride
        self._starts = words.bounds[self.text] + np.minimum(
            offset, last_start[self.text]
        )
        self._words = words
        self._steps = np.arange(length)[:, None]

    def words_of(self, window_idx: np.ndarray | slice) -> np.ndarray:
        """Return a (step, window) array of distinct-word indices, padded with -1 past the end of a short text."""
        positions = self._starts[window_idx] + self._steps
        in_bounds = positions < self._words.bounds[self.text[window_idx] + 1]
        return np.where(in_bounds, self._words.index.take(positions, mode="clip"), -1)

    def map(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``function`` to the output of ``words_of`` in batches, returning one value per window."""
        batches = (
            slice(start, start + _WINDOW_BATCH_SIZE)
            for start in range(0, len(self.text), _WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [np.empty(0), *(function(self.words_of(batch)) for batch in batches)]
        )


@dataclass
class _Spelling:
    """Embedding indices of distinct words: one for each word itself, and a ragged array for its n-grams."""

    own: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    def take(self, word_ids: np.ndarray) -> "_Spelling":
        positions, offsets = take_rows(self.bounds, word_ids)
        return _Spelling(self.own[word_ids], self.grams[positions], offsets)

    def inputs(self, embeddings: Sequence[np.ndarray]) -> np.ndarray:
        """Build an (input, word) matrix with two inputs per embedding dimension and a final zero column for padding."""
        pairs = [
            (row[self.own], reduce_rows(np.maximum, row[self.grams], self.bounds))
            for row in embeddings
        ]
        return np.pad(np.vstack(pairs), ((0, 0), (0, 1)))


@dataclass
class ToxicityModel:
    """A trained model. Column i of ``embeddings`` is for the hash ``features[i]``; unknown hashes use the final zero column."""

    features: pd.Index
    embeddings: np.ndarray
    network: recurrent.Weights
    window: int
    stride: int

    def score(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        windows = _Windows(words, self.window, self.stride)
        logits = _compute_logits(
            self.network,
            _encode_word_features(words.distinct, self.features).inputs(
                self.embeddings
            ),
            windows,
        )
        return pa.array(
            reduce_rows(np.maximum, recurrent.sigmoid(logits), windows.bounds)
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to a bounded, deterministic sample of the documents whose ``doc_id`` has a ``toxic`` label.

    Text is the only model input. Rows with a null id, text or label are ignored. Duplicate texts count once, and
    as toxic if any of their labels is toxic. With no training examples, the model classifies nothing as toxic.
    """
    texts_df = docs.select(
        "doc_id", "text", xxhash64("text", lit(training.seed)).alias("draw")
    ).dropna()
    labels_df = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .distinct()
    )
    sizes_df = texts_df.select(
        "doc_id", "draw", octet_length("text").alias("bytes")
    ).distinct()
    labelled_df = (
        sizes_df.join(labels_df, "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled_df = materialize(labelled_df, "labelled")
    class_dfs = (labelled_df.where(col("toxic") == toxic) for toxic in (False, True))
    candidates_df = union_by_name(
        *(df.orderBy("draw").limit(training.max_examples // 2) for df in class_dfs)
    )

    sample_keys = []
    remaining_bytes = dict.fromkeys((False, True), training.max_bytes // 2)
    for text_hash, size, toxic in sorted(candidates_df.collect()):
        if size <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= size
            sample_keys.append((text_hash, toxic))
    sample_keys_df = broadcast(
        create_small_df(
            docs.sparkSession, sample_keys, {"draw": "bigint", "toxic": "boolean"}
        )
    )
    sample = (
        texts_df.join(sample_keys_df, "draw")
        .select("draw", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    examples, toxic = sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    del sample
    release_memory()
    return fit(examples, toxic, training)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 computed over the full ``text``.

    A text that is null or has no words scores 0. All rows and other columns are preserved.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: model_broadcast.value.score(texts), "double"
    )
    return docs.withColumn("toxicity", score_udf("text"))


def fit(
    texts: pa.Array, toxic: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a sample of texts and their boolean ``toxic`` labels."""
    rng = np.random.default_rng(training.seed)
    words, toxic = _drop_near_duplicates(texts, toxic)
    release_memory()
    features, doc_freqs = _vocabulary(words, toxic, training.least_texts)
    release_memory()
    word_features = _encode_word_features(words.distinct, features)
    windows = _Windows(words, training.window, training.stride)
    # Use leave-one-out counts so that a training text, like an unseen one, does not contribute to its own features.
    count_based = [
        _score_feature_toxicity(doc_freqs, leaving_out=label) for label in (0, 1)
    ]
    learned = np.zeros((training.learned_dimensions, len(features) + 1), np.float32)
    network = recurrent.init_weights(
        2 * (len(count_based[0]) + len(learned)), training.hidden_size, rng
    )
    optimiser = recurrent.Adam(network)
    is_toxic = toxic[windows.text]
    word_scores = word_features.inputs(count_based[0]).sum(axis=0)

    def score_windows(
        embeddings: Sequence[np.ndarray], use_network: bool
    ) -> np.ndarray:
        inputs = word_features.inputs(embeddings)
        count_scores = inputs.sum(axis=0)
        return (
            _compute_logits(network, inputs, windows)
            if use_network
            else windows.map(lambda ids: count_scores[ids].max(axis=0))
        )

    for iteration in range(training.alternations if len(is_toxic) else 0):
        clean_scores, toxic_scores = (
            score_windows([*rows, *learned], iteration > 0) for rows in count_based
        )
        top_windows = np.lexsort(
            (np.where(is_toxic, toxic_scores, clean_scores), windows.text)
        )[np.unique(windows.bounds)[1:] - 1]
        pools = [
            pool
            for pool in (
                top_windows[is_toxic[top_windows]],
                top_windows[~is_toxic[top_windows]],
                np.flatnonzero(~is_toxic),
            )
            if len(pool)
        ]
        for step in range(training.steps):
            batch = np.concatenate(
                [rng.choice(pool, training.batch_size // len(pools)) for pool in pools]
            )
            rate = training.learning_rate * (1 - step / training.steps)
            word_ids = windows.words_of(batch)
            # Fill some clean windows with their highest-scoring word, so the network learns not to accumulate weak signals.
            should_repeat = ~is_toxic[batch] & (
                rng.random(len(batch)) < _REPETITION_RATE
            )
            top_word = np.take_along_axis(
                word_ids, word_scores[word_ids].argmax(axis=0)[None], axis=0
            )
            word_ids = np.where(should_repeat & (word_ids >= 0), top_word, word_ids)
            optimiser.step(
                _train_step(
                    network,
                    count_based,
                    learned,
                    word_features,
                    word_ids,
                    is_toxic[batch],
                    rate,
                ),
                rate,
            )
    embeddings = np.vstack([_score_feature_toxicity(doc_freqs), learned])
    return ToxicityModel(
        features, embeddings, network, training.window, training.stride
    )


def _drop_near_duplicates(
    texts: pa.Array, toxic: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray]:
    """Deduplicate each class by MinHash, since near duplicates would make one text's incidental words look predictive."""
    chunks = list(iter_chunk_slices(texts, _SAMPLE_BATCH_BYTES))
    dedup_keys = toxic.astype(np.uint64)
    for chunk in chunks:
        dedup_keys[chunk] += reduce_rows(
            np.minimum, *build_shingle_sets(texts[chunk], width=5)
        )
    is_first = ~pd.Index(dedup_keys).duplicated()
    return (
        concat_tokenized_texts(
            [
                split_words(texts[chunk].filter(is_first[chunk]), ALPHANUMERIC)
                for chunk in chunks
            ]
        ),
        toxic[is_first],
    )


def _train_step(
    network: recurrent.Weights,
    count_based: Sequence[np.ndarray],
    learned: np.ndarray,
    word_features: _Spelling,
    word_ids: np.ndarray,
    toxic: np.ndarray,
    rate: float,
) -> recurrent.Weights:
    """Update the learned embeddings in place by SGD on a batch's cross-entropy, and return the network's gradients."""
    mask = word_ids >= 0
    unique_ids = np.unique(word_ids[mask])
    word_features, word_ids = word_features.take(unique_ids), np.where(
        mask, np.searchsorted(unique_ids, word_ids), -1
    )
    clean_inputs, toxic_inputs = (
        word_features.inputs([*rows, *learned]) for rows in count_based
    )
    inputs = np.where(
        toxic,
        _gather_step_inputs(toxic_inputs, word_ids),
        _gather_step_inputs(clean_inputs, word_ids),
    )
    logits, trace = recurrent.forward(network, inputs, mask, training=True)
    probs = recurrent.sigmoid(logits)
    # The target is the posterior probability that a window is toxic, given the prediction and a noisy label.
    likelihood = np.where(toxic, 1 - _LABEL_NOISE_RATE, _LABEL_NOISE_RATE).astype(
        np.float32
    )
    target = probs * likelihood / (probs * likelihood + (1 - probs) * (1 - likelihood))
    gradients, d_inputs = recurrent.backward(
        network, trace, (probs - target) / len(toxic)
    )

    # Plain SGD updates an embedding only as often as it occurs, which avoids overfitting to rare words.
    d_learned = d_inputs.swapaxes(0, 1)[-2 * len(learned) :]
    word_updates = rate * np.stack(
        [np.bincount(word_ids[mask], d_input[mask]) for d_input in d_learned]
    )
    word_idx = offsets_to_row_indices(word_features.bounds)
    for row, d_word, d_pooled in zip(learned, word_updates[::2], word_updates[1::2]):
        values = row[word_features.grams]
        is_max = (
            values == reduce_rows(np.maximum, values, word_features.bounds)[word_idx]
        )
        np.subtract.at(
            row,
            word_features.grams[is_max],
            d_pooled[word_idx[is_max]]
            / np.bincount(word_idx[is_max])[word_idx[is_max]],
        )
        np.subtract.at(row, word_features.own, d_word)
    learned[:, -1] = 0
    return gradients


def _compute_logits(
    network: recurrent.Weights, inputs: np.ndarray, windows: _Windows
) -> np.ndarray:
    return windows.map(
        lambda word_ids: recurrent.forward(
            network, _gather_step_inputs(inputs, word_ids), word_ids >= 0
        )[0]
    )


def _gather_step_inputs(inputs: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return inputs.take(word_ids, axis=1).swapaxes(0, 1)


def _hash_word_features(words: pa.Array) -> _Spelling:
    """Hash each lowercased word and its character n-grams."""
    words, ngrams = pc.utf8_lower(words), []
    for length, word_idx, hashes in iter_char_ngrams(words, _LONGEST_STEM):
        if length in _INNER_GRAMS:
            ngrams.append((word_idx, hashes))
        elif length > max(_INNER_GRAMS):
            prefix_idx = np.flatnonzero(np.diff(word_idx, prepend=-1))
            ngrams.append((word_idx[prefix_idx], hashes[prefix_idx]))
    word_idx, hashes = map(np.concatenate, zip(*ngrams))
    hashes_by_word = hashes[np.argsort(word_idx, kind="stable")].view(np.int64)
    return _Spelling(
        hash_words(words).view(np.int64),
        hashes_by_word,
        lengths_to_offsets(np.bincount(word_idx, minlength=len(words))),
    )


def _batch_words(words: pa.Array) -> list[pa.Array]:
    return [
        words.slice(start, _WORD_BATCH_SIZE)
        for start in range(0, len(words) + 1, _WORD_BATCH_SIZE)
    ]


def _encode_word_features(words: pa.Array, features: pd.Index) -> _Spelling:
    encoded_batches = [
        (
            features.get_indexer(batch.own),
            features.get_indexer(batch.grams).astype(np.int32),
            np.diff(batch.bounds),
        )
        for batch in map(_hash_word_features, _batch_words(words))
    ]
    word_feature_ids, ngram_feature_ids, ngram_counts = map(
        np.concatenate, zip(*encoded_batches)
    )
    return _Spelling(
        word_feature_ids, ngram_feature_ids, lengths_to_offsets(ngram_counts)
    )


def _vocabulary(
    words: TokenizedTexts, toxic: np.ndarray, min_doc_freq: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the features found in at least ``min_doc_freq`` texts, with their clean and toxic document frequencies."""
    hashes = np.empty(0, np.int64)
    for batch in map(_hash_word_features, _batch_words(words.distinct)):
        hashes = np.sort(np.concatenate([hashes, batch.own, batch.grams]))
        hashes = np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
    features = pd.Index(hashes)
    word_features = _encode_word_features(words.distinct, features)
    doc_freqs = np.zeros((2, len(features)))
    for label, word_ids in zip(toxic, np.split(words.index, words.bounds[1:-1])):
        text_features = word_features.take(pd.unique(word_ids))
        doc_freqs[int(label), np.append(text_features.own, text_features.grams)] += 1
    is_frequent = doc_freqs.sum(axis=0) >= min_doc_freq
    return features[is_frequent], doc_freqs[:, is_frequent]


def _score_feature_toxicity(
    doc_freqs: np.ndarray, leaving_out: int | None = None
) -> np.ndarray:
    """Compute two toxicity scores from 0 to 1 per feature, optionally excluding one text of class ``leaving_out``.

    The first is how far the Wilson lower bound on the toxic rate of texts with the feature exceeds the
    base rate. The second suppresses that score unless the feature almost never occurs in clean texts.
    """
    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)
    z = 3.0
    n_clean, n_toxic = (
        np.maximum(counts - (label == leaving_out), 0)
        for label, counts in enumerate(doc_freqs)
    )
    total = np.maximum(n_clean + n_toxic, 1)
    wilson_lower = (
        n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * n_clean / total + z**2 / 4)
    ) / (total + z**2)
    excess_rate = np.maximum(wilson_lower - base_rate, 0) / (1 - base_rate)
    return np.pad(
        [excess_rate, excess_rate * (n_toxic / total) ** 16], ((0, 0), (0, 1))
    ).astype(np.float32)
