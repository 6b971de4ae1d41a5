"""A small text classifier: random-indexing word vectors, pooled per document, and a two-layer network."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import xxhash

from tradelake.llm.batches import forget_rarest

TOKEN = re.compile(r"\w+|[^\w\s]+")
NONZERO = 4


class WordBuckets:
    """Bucket numbers of a text's words and marks, by a hash of each; words seen are remembered."""

    def __init__(self, buckets: int, memory: int = 400_000):
        self.buckets, self._memory, self._known = buckets, memory, {}

    def of(self, text: str) -> np.ndarray:
        forget_rarest(self._known, self._memory)
        words = text.split()
        found = list(map(self._known.get, words))
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    tokens = [xxhash.xxh32_intdigest(t.encode()) % self.buckets for t in TOKEN.findall(word)]
                    found[i] = self._known[word] = np.array(tokens, "<i4").tobytes()
        return np.frombuffer(b"".join(found), "<i4")


def index_vectors(buckets: int, size: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The fixed random vector of each bucket: the places of its few non-zero components, and their signs."""
    random = np.random.default_rng(seed)
    return random.integers(0, size, (buckets, NONZERO)), random.choice([-1.0, 1.0], (buckets, NONZERO))


def add_contexts(total: np.ndarray, tokens: np.ndarray, places: np.ndarray, signs: np.ndarray) -> None:
    """Add to each word's row of ``total`` the index vectors of the words next to it."""
    for word, neighbour in ((tokens[1:], tokens[:-1]), (tokens[:-1], tokens[1:])):
        for j in range(NONZERO):
            at = word.astype(np.int64) * total.shape[1] + places[neighbour, j]
            total += np.bincount(at, signs[neighbour, j], total.size).reshape(total.shape)


def word_vectors(contexts: np.ndarray, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Unit context vector of each bucket beside its own index vector of the same length."""
    own = np.zeros_like(contexts)
    np.add.at(own, (np.arange(len(own))[:, None], places), signs)
    both = np.concatenate([contexts / np.maximum(np.linalg.norm(contexts, axis=1), 1e-9)[:, None], own / np.sqrt(NONZERO)], axis=1)
    return both.astype(np.float32)


def pooled(tokens: np.ndarray, vectors: np.ndarray, chunk: int = 10_000) -> np.ndarray:
    """A document's word vectors in one row: their mean and standard deviation, the mean product of neighbours (near 1
    where words repeat at once) and the logarithm of the number of words. Zeros for a text without words."""
    size = vectors.shape[1]
    total, squares, products = np.zeros(size), np.zeros(size), 0.0
    for start in range(0, len(tokens), chunk):
        rows = vectors[tokens[start : start + chunk + 1]]  # one more, for the last product
        products += float(np.vdot(rows[1:], rows[:-1]))
        rows = rows[:chunk]
        total += rows.sum(axis=0)
        squares += np.einsum("ij,ij->j", rows, rows)
    count = max(1, len(tokens))
    mean = total / count
    deviation = np.sqrt(np.maximum(squares / count - mean * mean, 0))
    return np.concatenate([mean, deviation, [products / max(1, len(tokens) - 1) / 2, np.log1p(len(tokens))]]).astype(np.float32)


@dataclass
class Network:
    """Two layers, with the inputs scaled by the training rows and the output by a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        hidden = np.tanh(x @ w1 + b1)
        return hidden, hidden @ w2 + b2[0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        logits = self._forward((features - self.centre) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def train_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 1) -> Network:
    """Fit by Adam on four fifths of the rows; the other fifth sets the temperature, by least log loss."""
    random = np.random.default_rng(seed)
    features, labels = features.astype(np.float64), labels.astype(np.float64)
    net = Network(features.mean(axis=0), features.std(axis=0) + 1e-3)
    size = features.shape[1]
    net.weights = [random.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    x, order = (features - net.centre) / net.scale, random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // 128)):
            out, logits = net._forward(x[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - labels[rows]) / len(rows)
            back = error[:, None] * net.weights[2] * (1 - out * out)
            gradients = [x[rows].T @ back + 1e-4 * net.weights[0], back.sum(axis=0), out.T @ error, np.array([error.sum()])]
            step += 1
            for w, g, (m, v) in zip(net.weights, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, sign = net._forward(x[held])[1], 2 * labels[held] - 1
        choices = np.geomspace(0.25, 16, 60)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -sign * logits / t).mean() for t in choices])])
    return net
