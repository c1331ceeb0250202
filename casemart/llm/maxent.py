"""A hashed maximum-entropy model with hierarchical softmax: the NumPy routines a task runs on a batch of tokens.

A word is predicted through a sequence of increasingly specific classes (Goodman, "Classes for Fast Maximum
Entropy Training", 2001). The classes form a Huffman tree, so depth grows with the vocabulary while frequent words
have short paths. Each internal node is a softmax over ``FAN_OUT`` children, whose logits are the unigram
log-probabilities plus one hash table row per context feature (Mikolov et al., "Strategies for Training
Large Scale Neural Network Language Models", 2011). With all weights at zero, it reduces to the unigram model.
"""

from dataclasses import dataclass

import numpy as np

from casemart.llm.texts import mix64

FAN_OUT = 16
# Feature templates, as offsets back from the token: bigram, trigram, and skip-bigrams with gaps of one and two words.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 1024
# A row's learning rate is the inverse of its precision: the prior plus a fixed curvature per training example.
_PRIOR_PRECISION, _CURVATURE = 6.0, 0.25
_MAX_LOGIT = 60.0


def precision(visits: np.ndarray) -> np.ndarray:
    """Return the precision (inverse variance) of each weight row, given its number of training examples."""
    return _PRIOR_PRECISION + _CURVATURE * visits


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters: each node's unigram ``bias``, the hashed ``weights``, and per-row update counts (``visits``).

    Tree edges are numbered consecutively, ``FAN_OUT`` per internal node. ``leaves`` holds the incoming edge of each
    outcome, and ``branches`` the incoming edge of each internal node except the last, which is the root.
    """

    leaves: np.ndarray
    branches: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, table_bits: int) -> "MaxEnt":
        """Create a unigram model with probabilities proportional to ``frequencies``, which must all be positive."""
        edges, child_freqs = _huffman_tree(frequencies)
        probs = child_freqs / child_freqs.sum(axis=1, keepdims=True)
        bias = np.log(
            probs, out=np.full(probs.shape, -np.inf, np.float32), where=probs > 0
        )
        weights = np.zeros((2**table_bits, FAN_OUT), np.float32)
        visits = np.zeros(2**table_bits, np.int64)
        return cls(
            edges[: len(frequencies)], edges[len(frequencies) :], bias, weights, visits
        )

    def log_probabilities(
        self, features: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each outcome, given its column of ``features`` (64-bit hashes)."""
        log_probs = np.zeros(len(outcomes))
        for start in range(0, len(outcomes), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            token_idx, _, _, target_idx, exp_logits, normalizer = self._choices(
                features[:, batch], outcomes[batch]
            )
            log_probs[batch] = np.bincount(
                token_idx,
                np.log((exp_logits.take(target_idx) / normalizer).clip(min=1e-37)),
            )
        return log_probs

    def learn(self, features: np.ndarray, outcomes: np.ndarray) -> None:
        """Apply one in-place gradient step per mini-batch. Batches are strided so that each spans many texts."""
        num_batches = -(-len(outcomes) // _BATCH_TOKENS)
        # NumPy scatters one element at a time, so pack two adjacent weights into one complex number.
        packed_weights = self.weights.view(np.complex64).reshape(-1)
        width = FAN_OUT // 2
        row_view = self.weights.view(f"V{self.weights[0].nbytes}").reshape(-1)
        offsets = np.arange(0)
        last_position = np.empty(len(row_view), np.int32)
        # An unpickled array has its own dtype instance, which makes NumPy's scatter many times slower.
        visits = self.visits.view(np.int64)
        for batch_idx in range(num_batches):
            batch = (
                features[:, batch_idx::num_batches].copy(),
                outcomes[batch_idx::num_batches].copy(),
            )
            _, rows, weights, target_idx, exp_logits, normalizer = self._choices(*batch)
            np.add.at(visits, rows.ravel(), 1)
            exp_logits.reshape(-1)[target_idx] -= normalizer
            step_sizes = (1 / (precision(visits.take(rows)) * normalizer)).astype(
                np.float32
            )
            updates = np.einsum("fc,co->fco", step_sizes, exp_logits)
            # Apply each row's last update as a whole-row write, so only its earlier updates need to be scattered.
            rows, positions = rows.ravel(), np.arange(rows.size, dtype=np.int32)
            weights -= updates
            row_view.put(rows, weights.view(row_view.dtype))
            last_position.put(rows, positions)
            earlier = np.flatnonzero(last_position.take(rows) != positions)
            pending = (
                updates.reshape(-1, FAN_OUT)
                .take(earlier, axis=0)
                .reshape(-1)
                .view(np.complex64)
            )
            if len(pending) > len(offsets):
                offsets = np.tile(np.arange(width), len(rows))
            np.subtract.at(
                packed_weights,
                np.repeat(rows[earlier] * width, width) + offsets[: len(pending)],
                pending,
            )

    def _choices(
        self, features: np.ndarray, outcomes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass for every internal node on each outcome's path.

        For each node visited, return the token index, the hash table rows and their weights, the flat index of the
        target child, the exponentiated logits, and their sum.
        """
        tokens = [np.arange(len(outcomes))]
        edges = [self.leaves.take(outcomes)]
        while len(non_root := np.flatnonzero(edges[-1] < len(self.branches) * FAN_OUT)):
            tokens.append(tokens[-1].take(non_root))
            edges.append(self.branches.take(edges[-1].take(non_root) // FAN_OUT))
        token_idx = np.concatenate(tokens)
        path_edges = np.concatenate(edges, dtype=np.int64)
        nodes = path_edges // FAN_OUT
        rows = (
            mix64(features.take(token_idx, axis=1) + nodes.view(np.uint64)).view(
                np.int64
            )
            & len(self.weights) - 1
        )
        logits = self.bias.take(nodes, axis=0)
        weights = self.weights.take(rows, axis=0)
        for feature_weights in weights:
            logits += feature_weights
        exp_logits = np.exp(logits.clip(-np.inf, _MAX_LOGIT, out=logits), out=logits)
        target_idx = (np.arange(len(token_idx)) - nodes) * FAN_OUT + path_edges
        return (
            token_idx,
            rows,
            weights,
            target_idx,
            exp_logits,
            np.einsum("co->c", exp_logits),
        )


def _huffman_tree(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming edges (leaves, then non-root internal nodes) and each internal node's child frequencies."""
    num_internal = max(-(-(len(frequencies) - 1) // (FAN_OUT - 1)), 1)
    edges = np.empty(num_internal * FAN_OUT, np.int32)
    # Pad the first internal node with zero-frequency children, indexed from the end.
    padding = len(edges) - (len(frequencies) + num_internal - 1)
    nodes = np.arange(-padding, len(frequencies), dtype=np.int32)
    weights = np.pad(frequencies, (padding, 0))
    child_freqs = np.empty((num_internal, FAN_OUT), frequencies.dtype)
    num_built = 0
    while num_built < num_internal:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        # All nodes whose weight is at most that of the smallest new parent can be merged in one pass.
        num_new = (
            np.searchsorted(weights, weights[:FAN_OUT].sum(), side="right") // FAN_OUT
        )
        edges[nodes[: num_new * FAN_OUT]] = np.arange(
            num_built * FAN_OUT, (num_built + num_new) * FAN_OUT
        )
        child_freqs[num_built : num_built + num_new] = weights[
            : num_new * FAN_OUT
        ].reshape(num_new, FAN_OUT)
        nodes = np.append(
            nodes[num_new * FAN_OUT :],
            len(frequencies) + np.arange(num_built, num_built + num_new),
        )
        weights = np.append(
            weights[num_new * FAN_OUT :],
            child_freqs[num_built : num_built + num_new].sum(axis=1),
        )
        num_built += num_new
    return edges[: len(edges) - padding], child_freqs
