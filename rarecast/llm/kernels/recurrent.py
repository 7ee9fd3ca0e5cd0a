"""A gated recurrent unit with a class-factored softmax, trained by truncated backpropagation.

The network reads and predicts symbols, numbered so that each class is a contiguous id range:
P(symbol | state) = P(class | state) * P(symbol | class, state).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Maximum symbols per scoring window and per softmax chunk, which should fit in the CPU cache.
SCORED_AT_ONCE, SOFTMAX_ROWS = 32_768, 2048
# Logits up to this value are safe to exponentiate in float32.
MAX_SAFE_LOGIT = 50
# Small inputs use fewer lanes (a smaller batch size) so they still produce this many updates.
MIN_UPDATES = 100


@dataclass(frozen=True)
class TrainingConfig:
    hidden: int = 16
    window: int = 16
    lanes: int = 512
    learning_rate: float = 0.02
    seed: int = 42


class GruNetwork:
    """A GRU whose weights are views of one flat vector. Gate order is update, reset, candidate."""

    def __init__(
        self,
        class_bounds: np.ndarray,
        hidden_size: int,
        weights: np.ndarray | None = None,
    ):
        self.bounds = class_bounds
        self.hidden = hidden_size
        # The start-of-document input resets the hidden state. Its id follows the last symbol's.
        self.start = int(class_bounds[-1])
        num_classes = len(class_bounds) - 1
        self.class_of = np.repeat(
            np.arange(num_classes, dtype=np.int16), np.diff(class_bounds)
        )
        shapes = [
            (3, self.start + 1, hidden_size),
            (3, hidden_size, hidden_size),
            (self.start + num_classes, hidden_size),
            (self.start + num_classes,),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.flat = np.zeros(ends[-1], np.float32) if weights is None else weights
        # The output layer holds the symbol units, followed by the class units.
        self.inputs, self.recurrent, self.outputs, self.biases = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, ends[:-1]), shapes)
        )

    @classmethod
    def initial(
        cls, class_bounds: np.ndarray, masses: np.ndarray, config: TrainingConfig
    ) -> GruNetwork:
        """Initialise a network that predicts in proportion to ``masses``, regardless of state."""
        network = cls(class_bounds, config.hidden)
        rng = np.random.default_rng(config.seed)
        network.inputs[:] = rng.normal(0, 0.1, network.inputs.shape)
        # Bias the update gate so the units' initial memory timescales span 2 to about 50 steps.
        network.inputs[0] -= np.linspace(0, 2, config.hidden)
        network.recurrent[:] = rng.normal(
            0, 0.5 / config.hidden**0.5, network.recurrent.shape
        )
        priors = masses / masses.sum()
        network.biases[:] = np.log(
            np.append(priors, np.add.reduceat(priors, class_bounds[:-1]))
        )
        return network

    def advance(self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None):
        """Run the forward pass over ``inputs[step, lane]`` and return each step's hidden state.

        If given, ``cache`` collects the activations needed for backpropagation.
        """
        states = np.empty((*inputs.shape, self.hidden), self.flat.dtype)
        is_start = inputs == self.start
        for step, has_start in enumerate(is_start.any(axis=1).tolist()):
            if has_start:
                state = state.copy()
                state[is_start[step]] = 0
            gates = self.inputs.take(inputs[step], axis=1)
            hidden_proj = state @ self.recurrent
            # The gate activation is (1 + tanh(x)) / 2, which equals sigmoid(2x).
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[1] * hidden_proj[2]
            delta = np.tanh(candidate, out=candidate) - state
            delta *= sigmoid_gates[0]
            if cache is not None:
                cache.append((state, *gates, hidden_proj[2], delta, is_start[step]))
            state = np.add(state, delta, out=states[step])
        return states

    def predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: GruNetwork | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's natural log probability and, optionally, the state gradients.

        Given a zero-initialised ``gradient``, accumulate the output layer's loss gradients into
        it and return the gradients with respect to ``states``. Otherwise the second value is None.
        """
        order = self.class_of.take(targets).argsort(kind="stable")
        states, targets = states.take(order, axis=0), targets.take(order).astype(
            np.intp
        )
        classes = self.class_of.take(targets).astype(np.intp)
        row_idx = np.arange(len(order))
        log_probs, d_states = np.zeros(
            len(order), states.dtype
        ), gradient and np.zeros_like(states)
        # Applying biases as factors saves a pass over the logits. States lie in [-1, 1].
        priors = np.exp(self.biases)
        is_exp_safe = (
            np.abs(self.outputs) @ np.ones(self.hidden, states.dtype)
        ).max() < MAX_SAFE_LOGIT
        if gradient:
            inverse_priors = 1 / priors
            ones = np.ones_like(log_probs)
            scaled_weights = self.outputs * priors[:, None]

        def accumulate_softmax(
            rows: slice, units: slice, target_units: np.ndarray
        ) -> None:
            scores = self.outputs[units] @ states[rows].T
            if not is_exp_safe:
                scores -= scores.max(axis=0)
            target_idx = (target_units - units.start) * len(target_units) + row_idx[
                : len(target_units)
            ]
            log_probs[rows] += scores.take(target_idx)
            normalisers = priors[units] @ np.exp(scores, out=scores)
            log_probs[rows] -= np.log(normalisers)
            if gradient:
                scores *= np.reciprocal(normalisers)
                scores.ravel()[target_idx] -= inverse_priors.take(target_units)
                gradient.outputs[units] += scores @ states[rows]
                gradient.biases[units] += scores @ ones[rows]
                d_states[rows] += scores.T @ scaled_weights[units]

        for start in range(0, len(order), SOFTMAX_ROWS):
            rows = slice(start, start + SOFTMAX_ROWS)
            accumulate_softmax(
                rows, slice(self.start, None), self.start + classes[rows]
            )
        row_offsets = classes.searchsorted(np.arange(len(self.bounds))).tolist()
        for (start, end), (low, high) in zip(
            pairwise(row_offsets), pairwise(self.bounds.tolist())
        ):
            if end > start:
                accumulate_softmax(
                    slice(start, end), slice(low, high), targets[start:end]
                )
        log_probs += self.biases.take(targets) + self.biases[self.start :].take(classes)
        if gradient:
            gradient.outputs *= priors[:, None]
            gradient.biases *= priors
        inverse_order = np.empty_like(order)
        inverse_order[order] = row_idx
        return log_probs.take(inverse_order), gradient and d_states.take(
            inverse_order, axis=0
        )

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's summed loss and the state for the next window."""
        gradient = GruNetwork(self.bounds, self.hidden, np.zeros_like(self.flat))
        cache = []
        states = self.advance(inputs, state, cache)
        d_states = self.predict(
            states.reshape(-1, self.hidden), targets.ravel(), gradient
        )[1]
        d_states = d_states.reshape(states.shape)
        d_hidden = 0.0
        d_gates = np.empty((3, *states.shape), states.dtype)
        # The update and reset gates use sigmoid(2x), so their gradients carry a factor of 2.
        gate_scales = np.array([2, 2, 1], states.dtype)[:, None, None]
        backward_weights = np.ascontiguousarray(
            self.recurrent.transpose(0, 2, 1) * gate_scales
        )
        for step in reversed(range(len(inputs))):
            prev_state, update, reset, candidate, hidden_proj, delta, is_start = cache[
                step
            ]
            d_update, d_reset, d_candidate = d_gates[:, step]
            d_hidden = d_states[step] + d_hidden
            d_tanh_output = d_hidden * update
            d_hidden -= d_tanh_output
            np.multiply(d_hidden, delta, out=d_update)
            np.multiply(d_tanh_output, 1 - candidate * candidate, out=d_candidate)
            d_hidden_proj = d_candidate * reset
            np.multiply(d_hidden_proj * hidden_proj, 1 - reset, out=d_reset)
            for gate, d_proj in enumerate((d_update, d_reset, d_hidden_proj)):
                gradient.recurrent[gate] += prev_state.T @ d_proj
                d_hidden += d_proj @ backward_weights[gate]
            d_hidden[is_start] = 0
        flat_idx = inputs.reshape(-1, 1).astype(np.intp) * self.hidden + np.arange(
            self.hidden
        )
        for gate in range(3):
            np.add.at(
                gradient.inputs[gate].ravel(), flat_idx.ravel(), d_gates[gate].ravel()
            )
        gradient.inputs *= gate_scales
        gradient.recurrent *= gate_scales
        return gradient.flat, states[-1]

    def train(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        config: TrainingConfig,
        lr_range: tuple,
    ):
        """Run one Adam epoch over concatenated documents, with a linear ``lr_range`` schedule.

        The stream is split into parallel sequences (lanes). Gradients are truncated at window
        boundaries, but the hidden state carries over.
        """
        batch_size = int(
            np.clip(len(symbols) // (config.window * MIN_UPDATES), 1, config.lanes)
        )
        shape = batch_size, -(-len(symbols) // batch_size)
        # Pad the last lane by wrapping around to the start of the stream.
        inputs = np.resize(self._inputs(symbols, lengths), shape).T
        targets = np.resize(symbols, shape).T
        state = np.zeros((batch_size, self.hidden), np.float32)
        first_moment = np.zeros_like(self.flat)
        second_moment = np.zeros_like(self.flat)
        starts = range(0, len(inputs), config.window)
        for step, (start, lr) in enumerate(
            zip(starts, np.linspace(*lr_range, len(starts))), 1
        ):
            window = slice(start, start + config.window)
            gradient, state = self.backpropagate(inputs[window], targets[window], state)
            # These are 10 and 100 times Adam's moments, which leaves m / sqrt(v) unchanged.
            first_moment *= 0.9
            first_moment += gradient
            second_moment *= 0.99
            second_moment += np.square(gradient, out=gradient)
            update = np.sqrt(second_moment, out=gradient)
            # A large epsilon damps the weight updates for rare symbols.
            update += 3
            np.divide(first_moment, update, out=update)
            update *= float(lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step))
            self.flat -= update

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood, carrying its state across windows."""
        inputs = self._inputs(symbols, lengths)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.zeros((len(order), self.hidden), np.float32)
        totals, offset = np.zeros(len(order)), 0
        while num_active := np.count_nonzero(lengths > offset):
            width = min(
                max(SCORED_AT_ONCE // num_active, 1), lengths[num_active // 2] - offset
            )
            steps = np.arange(offset, offset + width)[:, None]
            positions = starts[:num_active] + steps
            mask = steps < lengths[:num_active]
            states = self.advance(
                inputs.take(positions, mode="clip"), state[:num_active]
            )
            targets = symbols.take(positions, mode="clip").ravel()
            log_probs = self.predict(states.reshape(-1, self.hidden), targets)[
                0
            ].reshape(mask.shape)
            totals[order[:num_active]] += log_probs.sum(
                axis=0, where=mask, dtype=np.float64
            )
            state, offset = states[-1], offset + width
        return totals

    def _inputs(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        inputs = np.roll(symbols, 1)
        inputs[np.cumsum(lengths) - lengths] = self.start
        return inputs
