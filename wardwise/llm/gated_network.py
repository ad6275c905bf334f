"""A small gated recurrent network over word codes, trained and run in numpy.

Its output is factored: a softmax over classes, then one over the words of the
class.  Classes behind the last word stand for themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN = 16
#: Words of each class.
MEMBERS = 32
#: Documents follow each other in so many lanes while the network learns.
LANES = 512
#: Steps through which errors are sent back; states are carried on from one window to the next.
WINDOW = 16
RATE = 0.05
#: Tokens whose outputs are worked out together when texts are scored.
BLOCK = 1 << 15
#: Bound of scores, whose exponentials then fit in 32-bit numbers.
LARGEST = 80.0
#: Code of a text's end, which also stands before its first word.
END = 0


class Network(NamedTuple):
    inputs: np.ndarray  # codes x 3 HIDDEN: update gate, reset gate, new state
    states: np.ndarray  # HIDDEN x 3 HIDDEN
    classes: np.ndarray  # HIDDEN x classes
    class_bias: np.ndarray
    words: np.ndarray  # words x HIDDEN
    word_bias: np.ndarray


def start(counts: np.ndarray, n_words: int) -> Network:
    """A network that gives every code its share in ``counts``; the first ``n_words`` codes are words, a multiple of MEMBERS."""
    random = np.random.default_rng(11)
    own = counts[:n_words].reshape(-1, MEMBERS)
    classes = np.concatenate((own.sum(axis=1), counts[n_words:]))

    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    def share(n: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(n, 1e-9) / max(1, counts.sum())).astype(np.float32)

    return Network(small(len(counts), 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN), small(HIDDEN, len(classes)) / 10, share(classes), small(n_words, HIDDEN) / 10, share(own.ravel()))


def step(net: Network, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next states from the inputs' rows, with what learning needs again: gates, new part, and states times weights."""
    sent = state @ net.states
    gates = np.tanh((given[:, : 2 * HIDDEN] + sent[:, : 2 * HIDDEN]) * np.float32(0.5))
    gates *= np.float32(0.5)
    gates += np.float32(0.5)
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * sent[:, 2 * HIDDEN :])
    return new + update * (state - new), update, reset, new, sent[:, 2 * HIDDEN :]


def _choose(scores: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of the right columns; ``scores`` become probabilities.

    Scores are near the logarithms of shares, so none comes close to LARGEST
    and no maximum has to be taken off first.
    """
    np.minimum(scores, LARGEST, out=scores)
    own = scores[np.arange(len(right)), right]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    scores *= (1 / total)[:, None]
    return own - np.log(total), scores


def outputs(net: Network, states: np.ndarray, codes: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray | None, tuple[np.ndarray, ...]]:
    """Log likelihood of each code after its state; when learning also the states' and the layers' gradients."""
    n_words, n_classes = len(net.words), len(net.words) // MEMBERS
    kind = np.where(codes < n_words, codes // MEMBERS, codes - n_words + n_classes)
    likelihood, chances = _choose(states @ net.classes + net.class_bias, kind)
    back, layers = None, ()
    if learn:
        chances[np.arange(len(codes)), kind] -= 1
        back = chances @ net.classes.T
        layers = (states.T @ chances, chances.sum(axis=0), np.zeros_like(net.words), np.zeros_like(net.word_bias))
    order = np.argsort(kind.astype(np.uint16), kind="stable")
    edges = np.searchsorted(kind[order], np.arange(n_classes + 1))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a == b:
            continue
        rows, members = order[a:b], slice(k * MEMBERS, (k + 1) * MEMBERS)
        own = states[rows]
        right = codes[rows] - k * MEMBERS
        found, chances = _choose(own @ net.words[members].T + net.word_bias[members], right)
        likelihood[rows] += found
        if learn:
            chances[np.arange(b - a), right] -= 1
            back[rows] += chances @ net.words[members]
            layers[2][members] = chances.T @ own
            layers[3][members] = chances.sum(axis=0)
    return likelihood, back, layers


class Learner:
    """Trains a copy of a network on streams of texts, each of which it reads once."""

    def __init__(self, net: Network):
        self.net = Network(*(w.copy() for w in net))
        self.squares = [np.full(w.shape, 1e-6, np.float32) for w in net]

    def move(self, k: int, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        """Take a step against the gradient, divided by the root of all squared gradients so far."""
        total = self.squares[k][rows] + gradient * gradient
        self.squares[k][rows] = total
        self.net[k][rows] -= np.float32(RATE) * gradient / np.sqrt(total)

    def read(self, codes: np.ndarray) -> float:
        """Learn from texts that follow each other, each with its end; returns the log likelihood met on the way.

        The stream is cut into lanes.  After every window errors are sent back
        through its steps.
        """
        net = self.net
        lanes = max(1, min(LANES, len(codes) // WINDOW))
        length = len(codes) // lanes
        table = codes[: lanes * length].reshape(lanes, length).T.astype(np.int64)
        before = np.vstack((np.full((1, lanes), END), table[:-1]))
        state, met = np.zeros((lanes, HIDDEN), np.float32), 0.0
        for at in range(0, length, WINDOW):
            given, wanted = before[at : at + WINDOW], table[at : at + WINDOW]
            steps, states = [], []
            rows, within = net.inputs[given], (given != END)[:, :, None].astype(np.float32)
            for own, inside in zip(rows, within, strict=True):
                state = state * inside
                steps.append((state, *step(net, own, state)))
                state = steps[-1][1]
                states.append(state)
            likelihood, back, layers = outputs(net, np.concatenate(states), wanted.ravel(), learn=True)
            met += float(likelihood.sum())
            to_inputs, to_states = self.sent_back(steps, within, back.reshape(len(given), lanes, HIDDEN))
            flat = given.ravel()
            order = np.argsort(flat.astype(np.uint16), kind="stable")
            used, first = np.unique(flat[order], return_index=True)
            scale = np.float32(1 / lanes)
            self.move(0, np.add.reduceat(to_inputs.reshape(-1, 3 * HIDDEN)[order], first) * scale, used)
            for k, gradient in enumerate((to_states, *layers), 1):
                self.move(k, gradient * scale)
        return met

    def sent_back(self, steps: list[tuple[np.ndarray, ...]], within: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the inputs' rows and of the weights between states, from the errors of a window's outputs."""
        error, to_states = np.zeros_like(back[0]), np.zeros_like(self.net.states)
        to_inputs = np.empty((*back.shape[:2], 3 * HIDDEN), np.float32)
        for t in reversed(range(len(steps))):
            old, _, update, reset, new, sent = steps[t]
            error = error + back[t]
            own = error * (1 - update) * (1 - new * new)
            row = to_inputs[t]
            row[:, :HIDDEN] = error * (old - new) * update * (1 - update)
            row[:, HIDDEN : 2 * HIDDEN] = own * sent * reset * (1 - reset)
            row[:, 2 * HIDDEN :] = own * reset
            to_states += old.T @ row
            error = (error * update + row @ self.net.states.T) * within[t]
            row[:, 2 * HIDDEN :] = own
        return to_inputs, to_states


def score(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Log likelihood of each whole text, whose codes end with END.

    Texts run side by side, long ones first, so that those still running stand
    together; each one's state is carried from window to window to its end.
    """
    found = np.zeros(len(texts))
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order])
    stream = np.concatenate([texts[k] for k in order]).astype(np.int64) if texts else np.empty(0, np.int64)
    first, ordered = ends - lengths[order], lengths[order]
    state, given, at = np.zeros((len(texts), HIDDEN), np.float32), np.full(len(texts), END), 0
    while len(ordered) and at < ordered[0]:
        states, wanted, owners, size = [], [], [], 0
        while size < BLOCK and at < ordered[0]:
            n = int(np.searchsorted(-ordered, -at, side="left"))
            state = step(net, net.inputs[given[:n]], state[:n])[0]
            given = stream[first[:n] + at]
            states.append(state)
            wanted.append(given)
            owners.append(order[:n])
            size, at = size + n, at + 1
        likelihood = outputs(net, np.concatenate(states), np.concatenate(wanted))[0]
        found += np.bincount(np.concatenate(owners), likelihood, len(texts))
    return found
