"""A gated recurrent language model over a small set of symbols, in numpy.

The next symbol's probability is factored into its class's and its own within the class, so a
step costs about two square roots of the number of symbols.  Training is by truncated
backpropagation: gradients stop at the window, the hidden state goes on to the next one.
"""

from __future__ import annotations

import numpy as np

END = 0  # ends every text, and is what the model sees before the first word
_RATE = 0.05


_MOST = np.float32(60)  # logits are held below this, so that exp stays finite


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place; a tanh is cheaper than an exp and a division."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x *= np.float32(0.5)
    x += np.float32(0.5)
    return x


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp of the logits, in place, and their sums by column."""
    np.minimum(x, _MOST, out=x)
    np.exp(x, out=x)
    return x, np.ones(len(x), np.float32) @ x


def _log_share(h: np.ndarray, weight: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax at one chosen row in each column."""
    logits = weight @ h
    logits += bias[:, None]
    exps, total = _exponentials(logits)
    return np.log(exps[chosen, np.arange(len(chosen))] / total)


def _softmax_error(h: np.ndarray, weight: np.ndarray, bias: np.ndarray, chosen: np.ndarray,
                   scale: np.float32) -> np.ndarray:
    """The softmax minus one at the chosen rows, scaled."""
    logits = weight @ h
    logits += bias[:, None]
    exps, total = _exponentials(logits)
    exps *= scale / total
    exps[chosen, np.arange(len(chosen))] -= scale
    return exps


class Gru:
    """Arrays by name, one column for each text; each has the sum of its squared gradients beside it, for Adagrad."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.arrays = arrays
        self.classes, self.members, self.hidden = arrays["inner"].shape

    @classmethod
    def start(cls, frequency: np.ndarray, classes: int, hidden: int, seed: int = 1) -> Gru:
        """A model that gives each symbol its frequency, whatever came before."""
        rng = np.random.default_rng(seed)
        share = (frequency / frequency.sum()).reshape(classes, -1)
        mass = share.sum(axis=1, keepdims=True)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        arrays = {"input": small(len(frequency), 3 * hidden), "state": small(3 * hidden, hidden),
                  "outer": 0.1 * small(classes, hidden), "outer_bias": np.log(mass[:, 0]).astype(np.float32),
                  "inner": 0.1 * small(classes, share.shape[1], hidden),
                  "inner_bias": np.log(share / mass).astype(np.float32)}
        return cls(arrays | {f"{name}_squares": np.full(a.shape, 1e-6, np.float32) for name, a in arrays.items()})

    def packed(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays.values()])

    def unpacked(self, flat: np.ndarray) -> Gru:
        """A model of this one's shape with other values."""
        ends = np.cumsum([a.size for a in self.arrays.values()])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        return Gru({name: part.reshape(a.shape).copy()
                    for (name, a), part in zip(self.arrays.items(), parts, strict=True)})

    def _step(self, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next hidden state, with what the backward pass needs."""
        size = self.hidden
        x = np.ascontiguousarray(np.take(self.arrays["input"], symbols, axis=0).T)
        s = self.arrays["state"] @ h
        gates = _sigmoid(x[:2 * size] + s[:2 * size])
        new = gates[:size] * s[2 * size:]
        new += x[2 * size:]
        np.tanh(new, out=new)
        after = h - new
        after *= gates[size:]
        after += new
        return after, gates, new, s[2 * size:]

    def _by_class(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order that puts the targets of a class together, and where each class then is."""
        group = targets // self.members
        ends = np.cumsum(np.bincount(group, minlength=self.classes)).tolist()
        spans = [(c, slice(low, high)) for c, (low, high) in enumerate(zip([0, *ends], ends, strict=False))]
        return np.argsort(group.astype(np.int16), kind="stable"), [(c, span) for c, span in spans if span.start < span.stop]

    def _log_probability(self, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        a = self.arrays
        order, spans = self._by_class(targets)
        h, targets = np.take(h, order, axis=1), targets[order]
        log_p = _log_share(h, a["outer"], a["outer_bias"], targets // self.members)
        for c, span in spans:
            log_p[span] += _log_share(h[:, span], a["inner"][c], a["inner_bias"][c], targets[span] % self.members)
        result = np.empty_like(log_p)
        result[order] = log_p
        return result

    def log_likelihood(self, symbols: np.ndarray, lengths: np.ndarray, together: int = 65_536) -> np.ndarray:
        """Natural log-probability of each whole text.

        ``symbols`` has the texts one after another, each ending with ``END``.  Texts advance
        together, longest first, so those still running are always the first rows of the state.
        Outputs are worked out for at least ``together`` symbols at a time.
        """
        order = np.argsort(-lengths, kind="stable")
        start, length = (np.cumsum(lengths) - lengths)[order], lengths[order]
        steps = int(length[0]) if len(length) else 0
        running = np.searchsorted(-length, -np.arange(steps), "left").tolist()
        total = np.zeros(len(lengths))
        h = np.zeros((self.hidden, len(lengths)), np.float32)
        before = np.full(len(lengths), END)
        states, targets, held = [], [], 0
        for t, count in enumerate(running):
            h = self._step(before[:count], h[:, :count])[0]
            before = symbols[start[:count] + t]
            states.append(h)
            targets.append(before)
            held += count
            if held >= together or t == steps - 1:
                texts = np.concatenate([np.arange(len(row)) for row in targets])
                log_p = self._log_probability(np.concatenate(states, axis=1), np.concatenate(targets))
                total += np.bincount(texts, log_p, minlength=len(total))
                states, targets, held = [], [], 0
        result = np.empty(len(total))
        result[order] = total
        return result

    def _update(self, name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        squares = self.arrays[f"{name}_squares"]
        squares[rows] += gradient * gradient
        self.arrays[name][rows] -= _RATE * gradient / np.sqrt(squares[rows])

    def train(self, symbols: np.ndarray, lanes: int = 512, window: int = 16) -> None:
        """One pass over texts that stand one after another, cut into parallel lanes.

        Lanes are at least a window long.  What is left over is trained the same way, in fewer lanes.
        """
        while len(symbols):
            lanes = max(1, min(lanes, len(symbols) // window))
            steps = len(symbols) // lanes
            self._train_lanes(symbols[:lanes * steps].reshape(lanes, steps).T, window)
            symbols = symbols[lanes * steps:]

    def _train_lanes(self, stream: np.ndarray, window: int) -> None:
        """Train on one lane in each column."""
        before = np.vstack([np.full((1, stream.shape[1]), END), stream[:-1]])
        h = np.zeros((self.hidden, stream.shape[1]), np.float32)
        for t in range(0, len(stream), window):
            h = self._train_window(before[t:t + window], stream[t:t + window], h)

    def _train_window(self, before: np.ndarray, targets: np.ndarray, h: np.ndarray) -> np.ndarray:
        size, tape, states = self.hidden, [], []
        for symbols in before:
            h = h * (symbols != END)  # a new text starts afresh
            after, gates, new, carried = self._step(symbols, h)
            tape.append((h, gates, new, carried))
            states.append(after)
            h = after
        slopes = self._train_output(np.concatenate(states, axis=1), targets.ravel())
        to_input = np.empty((len(before), 3 * size, before.shape[1]), np.float32)
        to_state = np.empty_like(to_input)
        weights, slope = self.arrays["state"].T, np.zeros_like(h)
        for t in reversed(range(len(before))):
            past, gates, new, carried = tape[t]
            keep, into = gates[size:], to_input[t]
            slope += slopes[:, t * before.shape[1]:(t + 1) * before.shape[1]]
            on_new = into[2 * size:]
            np.multiply(slope, 1 - keep, out=on_new)
            on_new *= 1 - new * new
            np.multiply(on_new, carried, out=into[:size])
            np.multiply(slope, past - new, out=into[size:2 * size])
            into[:2 * size] *= gates * (1 - gates)
            to_state[t, :2 * size] = into[:2 * size]
            np.multiply(on_new, gates[:size], out=to_state[t, 2 * size:])
            slope = (slope * keep + weights @ to_state[t]) * (before[t] != END)
        self._update("state", sum(to_state[t] @ entry[0].T for t, entry in enumerate(tape)))
        seen = before.ravel()
        order = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(seen[order]) > 0])
        by_symbol = to_input.transpose(0, 2, 1).reshape(-1, 3 * size)[order]
        self._update("input", np.add.reduceat(by_symbol, first), seen[order][first])
        return h

    def _train_output(self, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Update the output layers; returns the loss's slope at each hidden state."""
        a, scale = self.arrays, np.float32(1 / len(targets))
        order, spans = self._by_class(targets)
        h, targets = np.take(h, order, axis=1), targets[order]
        error = _softmax_error(h, a["outer"], a["outer_bias"], targets // self.members, scale)
        slope = a["outer"].T @ error
        self._update("outer", error @ h.T)
        self._update("outer_bias", error.sum(axis=1))
        for c, span in spans:
            part = h[:, span]
            error = _softmax_error(part, a["inner"][c], a["inner_bias"][c], targets[span] % self.members, scale)
            slope[:, span] += a["inner"][c].T @ error
            self._update("inner", error @ part.T, c)
            self._update("inner_bias", error.sum(axis=1), c)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return np.take(slope, back, axis=1)
