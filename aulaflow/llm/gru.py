"""A gated recurrent language model in numpy with a class-factored output.

Texts are sequences of symbols.  The probability of the next symbol is that of its class
times that of the symbol within its class, so a step computes two short softmaxes instead
of one over all symbols.  Many texts run side by side in lanes; the state is zero where a
text begins and carried from window to window until it ends.  States have one row per
unit and one column per lane, so that numpy works along whole rows of lanes.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapreplace

import numpy as np

HIDDEN = 16
WINDOW = 16  # steps through which gradients flow back
RATE = 0.01
LOG2_E = np.float32(np.log2(np.e))


class Weights:
    """All parameters as views into one array of 32-bit floats."""

    def __init__(self, symbols: int, classes: int, hidden: int = HIDDEN):
        if symbols % classes:
            raise ValueError("classes must have the same number of symbols")
        members = symbols // classes
        self.shapes = {
            "inputs": (symbols, 3 * hidden), "state": (hidden, 3 * hidden),
            "to_classes": (hidden + 1, classes),  # biases in the last row
            "to_members": (classes, hidden + 1, members)}
        self.hidden, self.n_members = hidden, members
        self.load(np.zeros(sum(map(np.prod, self.shapes.values())), np.float32))

    def load(self, flat: np.ndarray) -> "Weights":
        self.flat, at = np.array(flat, np.float32), 0
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at:at + size].reshape(shape))
            at += size
        self.classes, self.class_bias = self.to_classes[:-1], self.to_classes[-1]
        self.members, self.member_bias = self.to_members[:, :-1], self.to_members[:, -1]
        return self

    def start(self, frequencies: np.ndarray, seed: int = 0) -> "Weights":
        """Small random weights, and biases that give each symbol its frequency."""
        draw = np.random.default_rng(seed)
        self.load(draw.normal(0, 0.1, len(self.flat)))
        by_class = (frequencies + 1e-9).reshape(self.member_bias.shape)
        self.class_bias[:] = np.log(by_class.sum(1) / by_class.sum())
        self.member_bias[:] = np.log(by_class / by_class.sum(1, keepdims=True))
        return self


def lanes(texts: list[np.ndarray], most: int) -> Iterator[list[int]]:
    """Deal texts out to lanes of about equal length, longest lane first."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    n = min(most, len(texts))
    loads, dealt = [(0, i) for i in range(n)], [[] for _ in range(n)]
    for i in order:
        load, lane = loads[0]
        heapreplace(loads, (load + len(texts[i]), lane))
        dealt[lane].append(i)
    for load, lane in sorted(loads, reverse=True):
        if load:
            yield dealt[lane]


def windows(texts: list[np.ndarray], most_lanes: int, end: int,
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Inputs, targets, whether the state goes on, and each target's text, as arrays of
    (steps, lanes); later windows have fewer lanes.  A text's first input is ``end``."""
    dealt = list(lanes(texts, most_lanes))
    order = [i for lane in dealt for i in lane if len(texts[i])]
    if not order:
        return
    lengths = np.array([len(texts[i]) for i in order])
    symbols, owners = np.concatenate([texts[i] for i in order]), np.repeat(order, lengths)
    begins = np.cumsum(lengths) - lengths
    before, inside = np.roll(symbols, 1), np.ones(len(symbols), bool)
    before[begins], inside[begins] = end, False
    sizes = np.array([sum(len(texts[i]) for i in lane) for lane in dealt])
    starts, at = np.cumsum(sizes) - sizes, 0
    while at < sizes[0]:
        n = int((sizes > at).sum())
        steps = min(WINDOW, int(sizes[n - 1]) - at)
        cells = starts[:n] + np.arange(at, at + steps)[:, None]
        yield before[cells], symbols[cells], inside[cells], owners[cells]
        at += steps


def _powers(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of two in proportion to the probabilities, each row's sum of them, and the
    binary logarithm of the sum of the logits' own powers."""
    ones = np.ones(logits.shape[1], np.float32)
    top = logits.max(initial=0)  # one for all rows is faster, and enough unless a row is far below
    p = logits - top
    np.exp2(p, out=p)
    total = p @ ones
    if not total.all():
        top = logits.max(axis=1)
        p = np.exp2(logits - top[:, None])
        total = p @ ones
    return p, total, np.log2(total) + top


def _recur(w: Weights, inputs: np.ndarray, goes_on: np.ndarray, state: np.ndarray,
           kept: list | None = None) -> np.ndarray:
    """States after each step of a window, as (steps, units, lanes); ``kept`` collects
    what gradients need."""
    h, k = state, w.hidden
    states = np.empty((len(inputs), k, inputs.shape[1]), np.float32)
    given = np.ascontiguousarray(w.inputs[inputs].transpose(0, 2, 1))
    from_state = np.ascontiguousarray(w.state.T)
    for t, x in enumerate(given):
        h = h * goes_on[t]
        s = from_state @ h
        gates, own = x[:2 * k], s[2 * k:]
        gates += s[:2 * k]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new = gates[:k] * own
        new += x[2 * k:]
        np.tanh(new, out=new)
        if kept is not None:
            kept.append((h, gates[:k], gates[k:], own, new))
        h = np.subtract(h, new, out=states[t])
        h *= gates[k:]
        h += new
    return states


def _output(w: Weights, states: np.ndarray, target: np.ndarray, grad: Weights | None = None,
            ) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each target, in the order of ``target.ravel()``; with
    ``grad`` also the loss's gradient by the states, adding the weights' gradients to
    ``grad``."""
    steps, k, lanes = states.shape
    # Targets in order of class: a matrix product per class, all else at once.
    group, member = np.divmod(target.ravel(), w.n_members)
    order = np.argsort(group.astype(np.int16), kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=len(w.class_bias))).tolist()
    classes = [(c, a, b) for c, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
    h = np.ones((steps, lanes, k + 1), np.float32)  # the last column meets the biases
    h[:, :, :k] = states.transpose(0, 2, 1)
    h = h.reshape(-1, k + 1)[order]
    group, member, rows = group[order], member[order], np.arange(target.size)

    # Logits to base two, whose powers are faster.
    logits, to_members = h @ (w.to_classes * LOG2_E), w.to_members * LOG2_E
    inner = np.empty((len(h), w.n_members), np.float32)
    for c, a, b in classes:
        np.matmul(h[a:b], to_members[c], out=inner[a:b])
    p, total, log_total = _powers(logits)
    q, inner_total, log_inner_total = _powers(inner)
    scores = np.empty(len(h), np.float32)
    scores[order] = (logits[rows, group] - log_total + inner[rows, member] - log_inner_total) / LOG2_E
    if grad is None:
        return scores, None

    p *= (1 / total)[:, None]
    q *= (1 / inner_total)[:, None]
    p[rows, group] -= 1
    q[rows, member] -= 1
    grad.to_classes += h.T @ p
    own = np.empty((len(h), k), np.float32)
    for c, a, b in classes:
        grad.to_members[c] += h[a:b].T @ q[a:b]
        np.matmul(q[a:b], w.members[c].T, out=own[a:b])
    own += p @ w.classes.T
    back = np.empty_like(own)
    back[order] = own
    return scores, np.ascontiguousarray(back.reshape(steps, lanes, k).transpose(0, 2, 1))


def log_likelihoods(w: Weights, texts: list[np.ndarray], end: int,
                    most_lanes: int = 512) -> np.ndarray:
    """Natural log-probability of each whole text (symbols, ``end`` last)."""
    sums = np.zeros(len(texts))
    state = np.zeros((w.hidden, most_lanes), np.float32)
    for inputs, target, goes_on, owner in windows(texts, most_lanes, end):
        states = _recur(w, inputs, goes_on, state[:, :inputs.shape[1]])
        state = states[-1]
        scores, _ = _output(w, states, target)
        sums += np.bincount(owner.ravel(), scores, len(texts))
    return sums


class Adam:
    """Steps by running averages of the gradient and its square."""

    def __init__(self, w: Weights):
        self.mean, self.square, self.n = np.zeros_like(w.flat), np.zeros_like(w.flat), 0

    def step(self, w: Weights, grad: np.ndarray, share: float = 1.0) -> None:
        """Change the weights by ``share`` of a full step; ``grad`` is used up."""
        self.n += 1
        self.mean *= 0.9
        self.mean += 0.1 * grad
        grad *= grad
        grad *= 0.01
        self.square *= 0.99
        self.square += grad
        np.sqrt(self.square, out=grad)
        grad += 1e-8
        np.divide(self.mean, grad, out=grad)
        grad *= share * RATE / (1 + self.n / 2000) * np.sqrt(1 - 0.99 ** self.n) / (1 - 0.9 ** self.n)
        w.flat -= grad


def train(w: Weights, texts: list[np.ndarray], end: int, most_lanes: int = 256,
          adam: Adam | None = None) -> Weights:
    """One pass of truncated backpropagation over whole texts; ``adam`` carries the
    averages on from earlier texts."""
    adam = adam or Adam(w)
    grad, k = Weights(len(w.inputs), len(w.class_bias), w.hidden), w.hidden
    state = np.zeros((k, most_lanes), np.float32)
    lanes_in_use = min(most_lanes, len(texts))
    for inputs, target, goes_on, _ in windows(texts, most_lanes, end):
        grad.flat[:] = 0
        kept: list = []
        states = _recur(w, inputs, goes_on, state[:, :inputs.shape[1]], kept)
        state = states[-1]
        _, back = _output(w, states, target, grad)
        # Gradients by what enters the gates and the new state, from the input's side ...
        by_input = np.empty((len(inputs), 3 * k, inputs.shape[1]), np.float32)
        by_state = np.empty_like(by_input[0])  # ... and from the last state's
        later = np.zeros_like(state)
        for t in range(len(inputs) - 1, -1, -1):
            h, reset, update, own, new = kept[t]
            dh, entry = back[t], by_input[t]
            dh += later
            passed = dh * update
            dnew = np.multiply(dh - passed, 1 - new * new, out=entry[2 * k:])
            np.multiply(dnew, reset, out=by_state[2 * k:])
            np.multiply(by_state[2 * k:] * own, 1 - reset, out=entry[:k])
            np.multiply(passed * (h - new), 1 - update, out=entry[k:2 * k])
            by_state[:2 * k] = entry[:2 * k]
            grad.state += h @ by_state.T
            later = w.state @ by_state
            later += passed
            later *= goes_on[t]
        at = inputs.ravel().astype(np.intp)
        for column in range(3 * k):
            grad.inputs[:, column] = np.bincount(at, by_input[:, column].ravel(), len(w.inputs))
        grad.flat /= target.size
        # The last windows hold only the longest texts, which must not sway the weights.
        adam.step(w, grad.flat, inputs.shape[1] / lanes_in_use)
    return w
