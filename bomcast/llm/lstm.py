"""A bidirectional LSTM in NumPy for binary sequence labelling.

A dense layer embeds each item's features. Forward and backward LSTMs process the embeddings, and a
linear output layer scores each item from both hidden states and the item's own embedding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from bomcast.llm.batches import lengths_to_offsets, positions_within_runs

UNLABELLED = -1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _iter_time_steps(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the (direction, position) indices for each time step, without padding.

    Sequences are sorted by descending length, so the active ones always form a prefix of the batch.
    """
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    seq_indices = order[positions_within_runs(batch_sizes)]
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    seq_offsets = lengths_to_offsets(lengths)
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    positions = np.stack(
        (
            seq_offsets[seq_indices] + time_steps,
            seq_offsets[seq_indices + 1] - 1 - time_steps,
        )
    )
    directions = np.array([[0], [1]])
    return (
        (directions, positions[:, start:end])
        for start, end in zip(step_offsets, step_offsets[1:])
    )


class BiLstm:
    """Bidirectional LSTM over sequences concatenated into one array and delimited by ``lengths``."""

    def __init__(
        self, features: int, embedded: int = 48, hidden: int = 16, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        initial_weights = {
            "embed": rng.normal(0, 0.05, (features, embedded)),
            "input": rng.normal(0, embedded**-0.5, (2, embedded, 4 * hidden)),
            "recur": rng.normal(0, hidden**-0.5 / 2, (2, hidden, 4 * hidden)),
            # Gate order is input, forget, output, candidate. The forget gate bias starts at 1.
            "bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden), (2, 1, 1)),
            "from_state": rng.normal(0, 0.1, (2, hidden)),
            "from_item": rng.normal(0, 0.1, embedded),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in initial_weights.items()
        }

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the dense layer. Items are embedded independently, so input can be batched freely."""
        return np.tanh(features @ self.weights["embed"])

    def logits(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each embedded item."""
        return self._output(embeddings, self._states(embeddings, lengths))

    def _output(self, embeddings: np.ndarray, states: np.ndarray) -> np.ndarray:
        context = np.einsum("dnh,dh->n", states, self.weights["from_state"])
        return context + embeddings @ self.weights["from_item"]

    def _states(
        self, embeddings: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        weights, hidden_size = self.weights, self.hidden
        states = np.zeros((2, len(embeddings), hidden_size), embeddings.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_size), embeddings.dtype)
        for step in _iter_time_steps(lengths):
            num_active = step[1].shape[1]
            prev_state = state[:, :num_active]
            prev_cell = cell[:, :num_active]
            preact = (
                embeddings[step[1]] @ weights["input"] + prev_state @ weights["recur"]
            )
            preact += weights["bias"]
            gates = _sigmoid(preact[..., : 3 * hidden_size])
            candidate = np.tanh(preact[..., 3 * hidden_size :])
            cell = (
                gates[..., :hidden_size] * candidate
                + gates[..., hidden_size : 2 * hidden_size] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            states[step] = state = gates[..., 2 * hidden_size :] * tanh_cell
            if tape is not None:
                tape.append((step, prev_state, prev_cell, gates, candidate, tanh_cell))
        return states

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the labelled items' summed cross-entropy by backpropagation through time."""
        weights = self.weights
        hidden_size = self.hidden
        tape = []
        embeddings = self.embed(features)
        states = self._states(embeddings, lengths, tape)
        d_logits = (_sigmoid(self._output(embeddings, states)) - (labels == 1)) * (
            labels != UNLABELLED
        )
        d_states = d_logits[:, None] * weights["from_state"][:, None]
        d_preacts = np.zeros((2, len(embeddings), 4 * hidden_size), embeddings.dtype)
        prev_states = np.zeros_like(states)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), hidden_size), embeddings.dtype
        )
        for step, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(tape):
            num_active = step[1].shape[1]
            d_state = d_states[step] + d_state_next[:, :num_active]
            d_cell = d_state * gates[..., 2 * hidden_size :] * (1 - tanh_cell**2)
            d_cell += d_cell_next[:, :num_active]
            d_gates = np.dstack(
                (d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell)
            )
            d_candidate = d_cell * gates[..., :hidden_size] * (1 - candidate**2)
            d_preacts[step] = d_preact = np.concatenate(
                (d_gates * gates * (1 - gates), d_candidate), 2
            )
            prev_states[step] = prev_state
            d_state_next[:, :num_active] = d_preact @ weights["recur"].mT
            d_cell_next[:, :num_active] = (
                d_cell * gates[..., hidden_size : 2 * hidden_size]
            )
        d_embeddings = (d_preacts @ weights["input"].mT).sum(axis=0) + np.outer(
            d_logits, weights["from_item"]
        )
        return {
            "embed": features.T @ (d_embeddings * (1 - embeddings**2)),
            "input": embeddings.T @ d_preacts,
            "recur": prev_states.mT @ d_preacts,
            "bias": d_preacts.sum(axis=1, keepdims=True),
            "from_state": d_logits @ states,
            "from_item": d_logits @ embeddings,
        }

    def fit(
        self,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int,
        batch_size: int = 32,
    ) -> None:
        """Train on (features, labels) pairs with AdamW and linear learning rate decay to zero."""
        sorted_sequences = sorted(sequences, key=lambda sequence: len(sequence[1]))
        batches = [
            sorted_sequences[start : start + batch_size]
            for start in range(0, len(sorted_sequences), batch_size)
        ]
        rng = np.random.default_rng(0)
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        moments = {name: (0.0, 0.0) for name in self.weights}
        for step, batch_index in enumerate(batch_order, start=1):
            features, labels = zip(*batches[batch_index])
            lengths = np.array(list(map(len, labels)))
            gradients = self.gradients(
                np.concatenate(features), np.concatenate(labels), lengths
            )
            learning_rate = 0.02 * (1 - (step - 1) / len(batch_order))
            for name, gradient in gradients.items():
                exp_avg, exp_avg_sq = moments[name]
                moments[name] = exp_avg, exp_avg_sq = (
                    0.9 * exp_avg + 0.1 * gradient,
                    0.99 * exp_avg_sq + 0.01 * gradient**2,
                )
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 0.1)
                )
                self.weights[name] -= learning_rate * (
                    update + 0.05 * self.weights[name]
                )
