"""A convolutional text classifier in NumPy (Kim, EMNLP 2014) over hashed embeddings of words and their stems."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.batches import hash_strings, slice_batches, split_words
from orderlake.llm.learning import Adam, logit, sigmoid

STEM_LENGTHS = (4, 6)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "«»„“”‘’¡¿…–—"
_POSITIONS_AT_ONCE = 4096
_WILSON_Z = 3.0


@dataclass(frozen=True)
class TextCNNConfig:
    """Model and training hyperparameters. The number of filters per width equals the embedding dimension."""

    rows: int = 1 << 17
    dimensions: int = 16
    widths: Sequence[int] = (1, 2, 3)
    steps: int = 400
    batch: int = 32


@dataclass
class TextCNN:
    """A CNN with an embedding layer, filters of several widths, global max pooling and a logistic output.

    A word's vector is the sum of the embeddings of the word and its stems. Each feature hashes to one row, and
    ``owners`` stores the full hash of the feature assigned to that row. Any other feature maps to the last row, which
    is zero. Max pooling is sensitive to a single word, so without this check a long benign text would almost always
    have a hash collision with a toxic word.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        features, sequences = _extract_features(texts)
        vectors = self.embeddings[self.rows_of(features)].sum(axis=1)
        pooled = np.array(
            [
                _output_layer_inputs(self.pool(vectors, word_ids), len(word_ids))
                for word_ids in sequences
            ]
        )
        return sigmoid((pooled * self.output).sum(axis=1))

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each hashed feature."""
        rows = (features % np.uint64(len(self.owners))).astype(np.int32)
        return np.where(self.owners[rows] == features, rows, len(self.owners))

    def windows(self, vectors: np.ndarray) -> np.ndarray:
        """Build sliding windows of concatenated word vectors, zero-padded past the end of the text."""
        dimensions = vectors.shape[1]
        windows = np.zeros((len(vectors), len(self.filters)), np.float32)
        for tap in range(min(len(self.filters) // dimensions, len(vectors))):
            windows[: len(vectors) - tap, tap * dimensions : (tap + 1) * dimensions] = (
                vectors[tap:]
            )
        return windows

    def pool(self, vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return each filter's maximum ReLU activation. Long texts are processed in overlapping chunks."""
        pooled = np.zeros_like(self.filter_bias)
        overlap = len(self.filters) // vectors.shape[1] - 1
        for start in range(0, len(word_ids), _POSITIONS_AT_ONCE):
            chunk = vectors.take(
                word_ids[start : start + _POSITIONS_AT_ONCE + overlap], axis=0
            )
            feature_maps = self.filters.T @ self.windows(chunk)[:_POSITIONS_AT_ONCE].T
            pooled = np.maximum(pooled, feature_maps.max(axis=1) + self.filter_bias)
        return pooled


def fit_network(
    examples: Iterable[pa.RecordBatch],
    shape: TextCNNConfig = TextCNNConfig(),
    seed: int = 0,
) -> TextCNN:
    """Train all layers on rows of ``text`` and ``label``, in any order. With no rows, every text scores near zero."""
    rng = np.random.default_rng(seed)
    features, sequences, labels = _build_training_set(examples)
    taps = np.arange(max(shape.widths) * shape.dimensions) // shape.dimensions
    filter_mask = taps[:, None] < np.repeat(shape.widths, shape.dimensions)
    network = _initialize_network(features, sequences, labels, shape, filter_mask, rng)
    rows = network.rows_of(features)
    dense_params = [network.filters, network.filter_bias, network.output]
    optimizer = Adam(dense_params)
    for step in range(shape.steps if len(labels) else 0):
        rate = 0.02 * (1 - step / shape.steps)
        batch = rng.integers(len(labels), size=min(shape.batch, len(labels)))
        gradients = [
            _backpropagate(network, rows[sequences[i]], labels[i], rate) for i in batch
        ]
        grad_filters, grad_bias, grad_output = (
            np.mean(param_grads, axis=0) for param_grads in zip(*gradients)
        )
        optimizer.step([grad_filters * filter_mask, grad_bias, grad_output], rate)
    return network


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a table of hashes for each distinct word and its stems, and each text as row indices into that table."""
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(cleaned, pa.binary()).view(pa.string()))
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
    stems = [
        hash_strings(pc.utf8_slice_codeunits(normalized, 0, length)) + np.uint64(length)
        for length in STEM_LENGTHS
    ]
    return np.column_stack([hash_strings(normalized), *stems]), words.by_text()


def _build_training_set(
    examples: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the ``_extract_features`` output and labels for all examples, sorted by text hash.

    Raw text is not retained after its batch slice is processed.
    """
    tables, rows = [np.zeros((0, 1 + len(STEM_LENGTHS)), np.uint64)], []
    for batch in slice_batches(examples, "text"):
        table, sequences = _extract_features(batch["text"])
        offset = sum(map(len, tables))
        rows += zip(
            hash_strings(batch["text"]),
            batch["label"].to_pylist(),
            [offset + word_ids for word_ids in sequences],
        )
        tables.append(table)
    rows.sort(key=lambda row: row[:2])
    features = np.concatenate(tables)
    _, first_indices, inverse = np.unique(
        features[:, 0], return_index=True, return_inverse=True
    )
    for *_, word_ids in rows:
        word_ids[:] = inverse[word_ids]
    return (
        features[first_indices],
        [word_ids for *_, word_ids in rows],
        np.array([label for _, label, _ in rows]),
    )


def _output_layer_inputs(pooled: np.ndarray, n_words: int) -> np.ndarray:
    """Append log length and a bias term. Length is included because longer texts are prone to spurious activations."""
    return np.append(pooled, [np.log1p(n_words) / 10, 1])


def _initialize_network(
    features: np.ndarray,
    sequences: list[np.ndarray],
    labels: np.ndarray,
    shape: TextCNNConfig,
    filter_mask: np.ndarray,
    rng: np.random.Generator,
) -> TextCNN:
    """Initialize the network, setting each embedding from how strongly its feature is associated with label 1.

    Max pooling passes a gradient to only one position per filter. With random initialization, training would need many
    epochs to find the few informative words among hundreds, and would overfit to rare words in the process.
    """
    unique_features, feature_ids = np.unique(features, return_inverse=True)
    feature_ids = feature_ids.reshape(features.shape)
    doc_counts = np.zeros(len(unique_features))
    positive_counts = np.zeros(len(unique_features))
    for word_ids, label in zip(sequences, labels):
        doc_feature_ids = feature_ids[word_ids]
        doc_counts[doc_feature_ids] += 1
        positive_counts[doc_feature_ids] += label
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    log_odds_ratios = np.maximum(
        logit(_wilson_lower_bound(positive_counts, doc_counts))
        - logit(min(base_rate, 0.5)),
        0,
    )

    ranked = np.lexsort((-doc_counts, -log_odds_ratios))
    ranked = ranked[doc_counts[ranked] > 2]
    rows, first_indices = np.unique(
        unique_features[ranked] % np.uint64(shape.rows), return_index=True
    )
    owners = np.zeros(shape.rows, np.uint64)
    owners[rows] = unique_features[ranked[first_indices]]
    embeddings = np.zeros((shape.rows + 1, shape.dimensions), np.float32)
    embeddings[rows] = rng.normal(0, 0.01, (len(rows), shape.dimensions))
    embeddings[rows, rng.integers(shape.dimensions, size=len(rows))] += log_odds_ratios[
        ranked[first_indices]
    ]

    filters = (rng.normal(0, 0.1, filter_mask.shape) * filter_mask).astype(np.float32)
    filters[: shape.dimensions, : shape.dimensions] = np.eye(shape.dimensions)
    output = np.zeros(filter_mask.shape[1] + 2)
    output[: shape.dimensions], output[-1] = 0.3, logit(base_rate) - 1
    return TextCNN(
        owners, embeddings, filters, np.zeros(filter_mask.shape[1], np.float32), output
    )


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _WILSON_Z
    margin = z * np.sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _backpropagate(
    network: TextCNN, rows: np.ndarray, label: float, rate: float
) -> list[np.ndarray]:
    """Apply an in-place SGD step to one example's embeddings and return its gradients for the dense layers."""
    padded = np.vstack([rows, np.full((1, rows.shape[1]), len(network.owners))])
    windows = network.windows(network.embeddings.take(padded.T, axis=0).sum(axis=0))
    feature_maps = network.filters.T @ windows[: max(len(rows), 1)].T
    max_positions = feature_maps.argmax(axis=1)
    pooled = np.maximum(feature_maps.max(axis=1) + network.filter_bias, 0) * bool(
        len(rows)
    )
    inputs = _output_layer_inputs(pooled, len(rows))
    error = sigmoid(inputs @ network.output) - label
    grad_pooled = error * network.output[: len(pooled)] * (pooled > 0)

    grad_vectors = (network.filters * grad_pooled).T.reshape(
        len(pooled), -1, 1, network.embeddings.shape[1]
    )
    rows_to_update = padded[
        np.minimum(max_positions[:, None] + np.arange(grad_vectors.shape[1]), len(rows))
    ]
    np.subtract.at(
        network.embeddings, rows_to_update, (rate * grad_vectors).astype(np.float32)
    )
    network.embeddings[-1] = 0
    return [windows[max_positions].T * grad_pooled, grad_pooled, error * inputs]
