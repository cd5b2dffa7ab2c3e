"""A character-level bidirectional LSTM with a linear-chain CRF, in numpy.

The architecture follows Lample et al., "Neural architectures for named entity recognition" (2016). The network is
tiny and its activations are piecewise linear, because it runs on every character of a corpus. Arrays are laid out as
``(time, feature, window)``, so that each step is a few contiguous operations on all windows. Tag 0 means "outside".
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from reelsync.llm.arrays import TimeMajorLayout

# The vocabulary has one symbol per ASCII character, one for all non-ASCII characters and one for padding (BEYOND).
NON_ASCII, BEYOND, SYMBOLS = 128, 129, 130
# The whole window is scored, but only the scores of its core are used. The margin on each side provides context.
WINDOW, MARGIN = 448, 32
CORE_LENGTH = WINDOW - 2 * MARGIN
WINDOWS_PER_PASS = 768
# Training clips the transition scores and adds a cost to incorrect tags' scores (Gimpel and Smith, "Softmax-margin
# CRFs", 2010). Correct tags then lead by more than transitions can offset, so most characters skip Viterbi decoding.
MOST_TRANSITION, HEAD_START = 1.0, 4.0


def _build_symbol_classes() -> np.ndarray:
    """Map each symbol to a character class. Members share a class embedding, so training generalizes across them."""
    classes = np.arange(SYMBOLS)
    control_chars = "".join(map(chr, [*range(32), 127]))
    for members in (
        string.ascii_letters,
        string.digits,
        control_chars + "!\"#$&'*,;<=>?\\^`{|}~",
    ):
        classes[list(members.encode())] = ord(members[0])
    return classes


SYMBOL_CLASSES = _build_symbol_classes()


class Tagger(NamedTuple):
    """Model weights. ``cells[direction]`` maps ``(embedding, 1, state)`` to the three gates and the cell update."""

    families: np.ndarray
    symbols: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_tags: int, hidden_dim: int, embed_dim: int, rng: np.random.Generator
    ) -> Tagger:
        cells = rng.normal(0, 0.08, (2, 4 * hidden_dim, embed_dim + 1 + hidden_dim))
        cells[:, 3 * hidden_dim :] *= 3
        cells[:, :, embed_dim] = np.repeat([0.5, 0.75, 0.5, 0], hidden_dim)
        class_embeddings = rng.normal(0, 0.7, (embed_dim, SYMBOLS))
        outputs = rng.normal(0, 0.5, (2, num_tags, hidden_dim))
        weights = (
            class_embeddings,
            np.zeros_like(class_embeddings),
            cells,
            outputs,
            np.zeros((num_tags, 1)),
            np.eye(num_tags),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def tag(self, symbols: np.ndarray) -> np.ndarray:
        """Predict tags for texts, each padded to a multiple of ``CORE_LENGTH`` with ``MARGIN`` or more ``BEYOND``.

        Windows overlap, and each character takes its scores from the window whose core contains it. A single Viterbi
        pass then decodes the whole text, so a span may cross any number of windows.
        """
        padded = np.pad(symbols, MARGIN, constant_values=BEYOND)
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[
            ::CORE_LENGTH
        ]
        # Bound the gain from a tag's incoming and outgoing transitions. A tag that trails by more can be pruned.
        two_step_scores = self.transitions[:, :, None] + self.transitions[None]
        max_gain = (two_step_scores - two_step_scores[:, :1]).max()
        positions, scores = [], []
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            batch = windows[start : start + WINDOWS_PER_PASS].copy()
            batch[batch[:, -MARGIN - 1] == BEYOND, -MARGIN:] = BEYOND
            core_scores = self.scores(batch)[MARGIN:-MARGIN]
            needs_decoding = (
                core_scores[:, 1:].max(axis=1) + max_gain >= core_scores[:, 0]
            ).T
            window, time = np.nonzero(
                needs_decoding & (batch[:, MARGIN:-MARGIN] != BEYOND)
            )
            positions.append((start + window) * CORE_LENGTH + time)
            scores.append(core_scores[time, :, window])
        positions = np.concatenate(positions)
        tags = np.zeros(len(symbols), np.uint8)
        segment_offsets = np.append(
            np.flatnonzero(np.diff(positions, prepend=-2) > 1), len(positions)
        )
        tags[positions] = viterbi(
            np.concatenate(scores), segment_offsets, self.transitions
        )
        return tags

    def scores(
        self, windows: np.ndarray, traces: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Compute ``(time, tag, window)`` scores for rows of symbols. ``traces`` records each step for ``gradient``."""
        (batch_size, length), (embed_dim, _), hidden_dim = (
            windows.shape,
            self.symbols.shape,
            self.outputs.shape[2],
        )
        embedding = self.families[:, SYMBOL_CLASSES] + self.symbols
        symbols_by_time = windows.T.astype(np.intp, order="C")
        embedding = np.ascontiguousarray(embedding.T)
        scores = np.tile(self.bias, (length, 1, batch_size))
        # Array-valued bounds use numpy's vectorized loops; scalar bounds and ``clip`` do not.
        high = np.ones((4 * hidden_dim, batch_size), self.cells.dtype)
        low = np.concatenate([0 * high[hidden_dim:], -high[:hidden_dim]])
        for direction, times in enumerate((range(length), reversed(range(length)))):
            inputs = np.zeros((embed_dim + 1 + hidden_dim, batch_size), high.dtype)
            gates = np.empty_like(high)
            inputs[embed_dim] = 1
            cell = np.zeros_like(high[:hidden_dim])
            state = inputs[embed_dim + 1 :]
            input_gate, forget_gate, output_gate, update = np.split(gates, 4)
            for time in times:
                inputs[:embed_dim] = embedding.take(symbols_by_time[time], axis=0).T
                np.dot(self.cells[direction], inputs, out=gates)
                np.maximum(np.minimum(gates, high, out=gates), low, out=gates)
                if traces:
                    traces[direction].append(
                        (time, inputs.copy(), gates.copy(), cell.copy())
                    )
                cell *= forget_gate
                cell += np.multiply(input_gate, update, out=update)
                np.maximum(
                    np.minimum(cell, high[:hidden_dim], out=state),
                    low[-hidden_dim:],
                    out=state,
                )
                state *= output_gate
                scores[time] += np.dot(self.outputs[direction], state)
        return scores

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
        """Compute the CRF loss for the labelled windows, and its gradient by backpropagation through time."""
        embed_dim = len(self.symbols)
        hidden_dim = self.outputs.shape[2]
        scores = self.scores(windows, traces := ([], []))
        scores[tags.T[:, None] != np.arange(len(self.bias))[:, None]] += HEAD_START
        loss, d_scores, d_transitions = _crf_gradient(scores, tags.T, self.transitions)
        grads = Tagger(
            *map(np.zeros_like, self[:-2]),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )
        d_embedding = np.zeros((embed_dim, *windows.T.shape), d_scores.dtype)
        for direction, trace in enumerate(traces):
            d_state = d_cell = 0
            for time, inputs, gates, prev_cell in reversed(trace):
                input_gate, forget_gate, output_gate, update = gates.reshape(
                    4, hidden_dim, -1
                )
                cell = prev_cell * forget_gate + input_gate * update
                clipped_cell = cell.clip(-1, 1)
                grads.outputs[direction] += (
                    d_scores[time] @ (clipped_cell * output_gate).T
                )
                d_state = d_state + self.outputs[direction].T @ d_scores[time]
                d_cell = d_cell + d_state * output_gate * (clipped_cell == cell)
                d_gates = np.concatenate(
                    [
                        d_cell * update,
                        d_cell * prev_cell,
                        d_state * clipped_cell,
                        d_cell * input_gate,
                    ]
                )
                d_gates *= np.abs(gates) < 1
                d_gates[:-hidden_dim] *= gates[:-hidden_dim] > 0
                grads.cells[direction] += d_gates @ inputs.T
                d_inputs = self.cells[direction].T @ d_gates
                d_embedding[:, time] += d_inputs[:embed_dim]
                d_state = d_inputs[embed_dim + 1 :]
                d_cell = d_cell * forget_gate
        for row, values in enumerate(d_embedding):
            grads.symbols[row] = np.bincount(windows.T.ravel(), values.ravel(), SYMBOLS)
            grads.families[row] = np.bincount(
                SYMBOL_CLASSES, grads.symbols[row], SYMBOLS
            )
        return loss, grads


def encode_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol id per code point."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), NON_ASCII).astype(
        np.uint8
    )


def fit_tagger(
    windows: np.ndarray,
    tags: np.ndarray,
    num_tags: int,
    steps: int,
    hidden_dim: int = 8,
) -> Tagger:
    """Train with Adam on random batches of labelled windows. The seed is fixed, so training is deterministic."""
    rng = np.random.default_rng(0)
    tagger = Tagger.untrained(num_tags, hidden_dim, 7, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    # The output layer needs large weights to compensate for hidden states being bounded by one.
    learning_rates = Tagger(
        families=0.02,
        symbols=0.004,
        cells=0.008,
        outputs=0.06,
        bias=0.06,
        transitions=0.03,
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=64)
        grads = tagger.gradient(windows[batch_indices], tags[batch_indices])[1]
        norm = max(
            1.0,
            sum(float(np.square(param_grad).sum()) for param_grad in grads) ** 0.5
            / 100,
        )
        for weights, grad, m, v, lr in zip(
            tagger, grads, first_moments, second_moments, learning_rates, strict=True
        ):
            m += 0.1 * (grad / norm - m)
            v += 0.02 * (np.square(grad / norm) - v)
            step_size = (
                lr
                * min(1, 2 * (1 - step / steps))
                * (1 - 0.98**step) ** 0.5
                / (1 - 0.9**step)
            )
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
        tagger.symbols[:] *= 0.98
        tagger.transitions.clip(
            -MOST_TRANSITION, MOST_TRANSITION, out=tagger.transitions
        )
    return tagger


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for segments of ``(character, tag)`` scores, each bounded by two "outside" characters."""
    layout = TimeMajorLayout(offsets)
    best_scores = scores[layout.source]
    path = np.zeros(len(scores), np.intp)
    incoming_scores = transitions[:1]
    for step in layout.steps:
        best_scores[step] += incoming_scores[: step.stop - step.start]
        incoming_scores = (best_scores[step][:, :, None] + transitions).max(axis=1)
    next_tags = path[:0]
    for step in reversed(layout.steps):
        padded_next_tags = np.pad(
            next_tags, (0, step.stop - step.start - len(next_tags))
        )
        next_tags = path[layout.source[step]] = (
            best_scores[step] + transitions.T[padded_next_tags]
        ).argmax(axis=1)
    return path


def _crf_gradient(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward and return the loss and the expected minus observed counts of each tag and transition."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.empty_like(emissions[:, :1])
    for time in range(len(scores)):
        if time:
            forward[time] *= exp_transitions.T @ forward[time - 1]
        scales[time] = forward[time].sum(axis=0)
        forward[time] /= scales[time]
    emissions /= scales
    for time in range(len(scores) - 1, 0, -1):
        backward[time - 1] = exp_transitions @ (emissions[time] * backward[time])
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    observed_transitions = np.tensordot(observed[:-1], observed[1:], ([0, 2], [0, 2]))
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], (emissions * backward)[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(scales).sum()
        - (observed * shifted).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        forward * backward - observed,
        expected_transitions - observed_transitions,
    )
