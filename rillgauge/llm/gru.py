"""Single-layer GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), implemented in NumPy.

Sequences are batched and processed one window of time steps at a time. The hidden state carries over between windows
and is reset only at the end of a sequence, while gradients are truncated at the start of each window.
"""

import heapq
from dataclasses import dataclass

import numpy as np

_MAX_BATCH_SIZE = 512


@dataclass
class Network:
    """GRU model with a flat ``weights`` vector. Class ``c`` spans token ids ``class_bounds[c]`` to the next bound."""

    class_bounds: np.ndarray
    hidden: int
    end: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, eos_id: int, hidden: int, seed: int
    ) -> "Network":
        """Initialise a network to predict the unigram ``frequencies``, which must be positive and sorted descending."""
        # Binning by equal total square-root frequency keeps both softmaxes small for a typical token.
        sqrt_freqs = np.sqrt(frequencies)
        bin_ids = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs)
            / sqrt_freqs.sum()
            * len(sqrt_freqs) ** 0.47
        ).astype(int)
        bounds = np.append(np.unique(bin_ids, return_index=True)[1], len(sqrt_freqs))
        num_params = 3 * (len(sqrt_freqs) + hidden) * hidden + (
            len(bounds) - 1 + len(sqrt_freqs)
        ) * (hidden + 1)
        network = cls(bounds, hidden, eos_id, np.zeros(num_params, np.float32))
        w_input, w_hidden, _, class_bias, _, token_bias = network.parts(network.weights)
        rng = np.random.default_rng(seed)
        w_input[:], w_hidden[:] = rng.normal(0, 0.3, w_input.shape), rng.normal(
            0, 0.1, w_hidden.shape
        )
        # Stagger the initial update gate biases so that hidden units cover both short and long time scales.
        w_input[:, 0] -= np.linspace(0, 4, hidden)
        class_bias[:, 0] = np.log(
            np.add.reduceat(frequencies, bounds[:-1]) / frequencies.sum()
        )
        token_bias[:, 0] = np.log(
            frequencies / np.repeat(frequencies[bounds[:-1]], np.diff(bounds))
        )
        return network

    def parts(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views: input and recurrent weights, then class and token weights and biases."""
        vocab_size = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        n = self.hidden
        shapes = [
            (vocab_size, 3, n),
            (3, n, n),
            (num_classes, n),
            (num_classes, 1),
            (vocab_size, n),
            (vocab_size, 1),
        ]
        end_offsets = np.cumsum([np.prod(shape) for shape in shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(vector, end_offsets[:-1]), shapes)
        ]

    def run_window(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning target log probabilities of shape (steps, batch) and the final hidden state.

        If a zero-initialised ``gradient`` is given, it is filled with the gradient of the summed negative
        log-likelihood.
        """
        w_input, w_hidden = self.parts(self.weights)[:2]
        gates = w_input.reshape(-1, self.hidden).take(
            3 * inputs[:, None] + np.arange(3)[:, None], axis=0
        )
        outputs = np.empty((*inputs.shape, self.hidden), w_input.dtype)
        is_eos = inputs == self.end
        cache = []
        for step, gate in enumerate(gates):
            prev_state = state.copy()
            prev_state[is_eos[step]] = 0
            hidden_proj = prev_state @ w_hidden
            update, reset, candidate = gate
            gate[:2] += hidden_proj[:2]
            _sigmoid_in_place(gate[:2])
            np.tanh(candidate + reset * hidden_proj[2], out=candidate)
            state = np.add(
                prev_state, update * (candidate - prev_state), out=outputs[step]
            )
            cache.append((prev_state, hidden_proj[2]))

        log_probs, d_outputs = self._predict(
            outputs.reshape(-1, self.hidden), targets.ravel(), gradient
        )
        if gradient is not None:
            self._propagate_back(
                inputs, gates, cache, d_outputs.reshape(outputs.shape), gradient
            )
        return log_probs.reshape(targets.shape), state

    def log_likelihoods(
        self, tokens: np.ndarray, offsets: np.ndarray, window: int = 32
    ) -> np.ndarray:
        """Return the natural log-likelihood of each sequence. ``tokens`` concatenates EOS-terminated sequences."""
        lengths = np.diff(offsets)
        batch_size = int(
            np.clip(len(tokens) // lengths.max(initial=1), 1, _MAX_BATCH_SIZE)
        )
        # Greedy packing: assign sequences, longest first, to the batch slot with the fewest tokens so far.
        slot_heap = [(0, slot) for slot in range(batch_size)]
        positions = np.zeros((len(lengths), 2), np.int64)
        for seq_idx in np.argsort(-lengths, kind="stable").tolist():
            pos, slot = positions[seq_idx] = slot_heap[0]
            heapq.heapreplace(slot_heap, (pos + int(lengths[seq_idx]), slot))
        batch = np.full((max(slot_heap)[0] + 1, batch_size), self.end, tokens.dtype)
        for (pos, slot), start, stop in zip(positions.tolist(), offsets, offsets[1:]):
            batch[pos + 1 : pos + 1 + stop - start, slot] = tokens[start:stop]

        scores = np.empty((len(batch) - 1, batch_size), self.weights.dtype)
        state = np.zeros((batch_size, self.hidden), scores.dtype)
        window = window * _MAX_BATCH_SIZE // batch_size
        for start in range(0, len(scores), window):
            chunk = batch[start : start + window + 1]
            scores[start : start + window], state = self.run_window(
                chunk[:-1], chunk[1:], state
            )
        return np.array(
            [
                scores[pos : pos + n, slot].sum(dtype=float)
                for (pos, slot), n in zip(positions, lengths)
            ]
        )

    def _predict(
        self, outputs: np.ndarray, targets: np.ndarray, gradient: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(token | class) and, if ``gradient`` is given, the gradient w.r.t. ``outputs``."""
        class_weights, class_bias, token_weights, token_bias = self.parts(self.weights)[
            2:
        ]
        grads = None if gradient is None else self.parts(gradient)[2:]
        bounds = self.class_bounds.tolist()
        classes = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.int16), np.diff(bounds)
        )[targets]
        order = np.argsort(classes, kind="stable")
        outputs = outputs.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        log_probs, d_outputs = _softmax_layer(
            class_weights, class_bias, outputs, classes, grads and grads[:2]
        )
        row_bounds = np.searchsorted(classes, np.arange(len(bounds))).tolist()
        for members, rows in zip(
            map(slice, bounds, bounds[1:]), map(slice, row_bounds, row_bounds[1:])
        ):
            if rows.stop > rows.start and members.stop - members.start > 1:
                token_grads = grads and [grad[members] for grad in grads[2:]]
                layer_args = (
                    token_weights[members],
                    token_bias[members],
                    outputs[rows],
                    targets[rows] - members.start,
                )
                token_log_probs, d_token_outputs = _softmax_layer(
                    *layer_args, token_grads
                )
                log_probs[rows] += token_log_probs
                if grads:
                    d_outputs[rows] += d_token_outputs
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_outputs.take(inverse_order, axis=0) if grads else None
        )

    def _propagate_back(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        cache: list,
        d_outputs: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        d_w_input, d_w_hidden = self.parts(gradient)[:2]
        w_hidden_t = np.ascontiguousarray(
            self.parts(self.weights)[1].transpose(0, 2, 1)
        )
        d_gates = np.empty((3, *d_outputs.shape), d_outputs.dtype)
        d_prev_state = 0
        for step in reversed(range(len(inputs))):
            (update, reset, candidate), (prev_state, hidden_proj) = (
                gates[step],
                cache[step],
            )
            d_state = d_outputs[step] + d_prev_state
            d_tanh = d_state * update
            d_prev_state = d_state - d_tanh
            d_candidate = np.multiply(
                d_tanh, 1 - candidate * candidate, out=d_gates[2, step]
            )
            d_update = np.multiply(
                d_prev_state * update, candidate - prev_state, out=d_gates[0, step]
            )
            d_hidden_proj = d_candidate * reset
            d_reset = np.multiply(
                d_hidden_proj * hidden_proj, 1 - reset, out=d_gates[1, step]
            )
            for gate, d_gate in enumerate((d_update, d_reset, d_hidden_proj)):
                d_w_hidden[gate] += prev_state.T @ d_gate
                d_prev_state += d_gate @ w_hidden_t[gate]
            d_prev_state[inputs[step] == self.end] = 0
        order = np.argsort(inputs, axis=None, kind="stable")
        unique_tokens, group_starts = np.unique(
            inputs.ravel()[order], return_index=True
        )
        for gate, d_gate in enumerate(d_gates.reshape(3, -1, self.hidden)):
            d_w_input[unique_tokens, gate] = np.add.reduceat(
                d_gate.take(order, axis=0), group_starts
            )


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and the Adam optimiser."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = Network(
            network.class_bounds, network.hidden, network.end, network.weights.copy()
        )
        self.learning_rate = learning_rate
        self.window = window
        self.symbols_seen = 0
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over concatenated, EOS-terminated sequences."""
        # Use smaller batches on small inputs to get enough updates. The last batch slot is padded by wrapping around.
        batch_size = int(np.clip(len(tokens) // (64 * self.window), 1, _MAX_BATCH_SIZE))
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.copy() for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((batch_size, self.network.hidden), np.float32)
        for start in range(0, len(inputs), self.window):
            steps = slice(start, start + self.window)
            gradient = np.zeros_like(self.network.weights)
            _, state = self.network.run_window(
                inputs[steps], targets[steps], state, gradient
            )
            self._update(gradient / (batch_size * self.window))
        self.symbols_seen += len(tokens)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, float(np.sqrt(np.square(gradient).sum())))
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self.learning_rate
            * (1 - 0.99**self._updates) ** 0.5
            / (1 - 0.9**self._updates)
        )
        self.network.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax_layer(
    weights: np.ndarray,
    bias: np.ndarray,
    outputs: np.ndarray,
    targets: np.ndarray,
    grads: list | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log probabilities. If ``grads`` is given, fill it and also return the gradient for ``outputs``."""
    scores = weights @ outputs.T
    scores += bias
    scores -= scores.max(axis=0)
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    target_logits = scores.take(target_indices)
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if not grads:
        return target_logits - np.log(sum_exp), None
    scores *= 1 / sum_exp
    scores.reshape(-1)[target_indices] -= 1
    grads[0][:], grads[1][:] = scores @ outputs, scores.sum(axis=1, keepdims=True)
    return target_logits - np.log(sum_exp), scores.T @ weights
