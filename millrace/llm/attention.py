"""A small causal self-attention model over classes of subword ids, in numpy.

Corpus counts say how likely a subword is after the one before it. The attention model
reads all subwords before a position and raises or lowers the chances of each class of
the next one, so that all subwords together keep a probability of one. The product over
a text is the text's probability. Long texts are read in overlapping
windows: each subword is scored once, with at least `WINDOW - STEP` subwords before it
wherever the text has them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

WINDOW = 32
STEP = WINDOW // 2
WIDTH = 16
CLASSES = 64
INPUTS = 1024
BATCH = 256
TRAIN_BATCH = 64
RATE = 0.04


SMOOTHING = 2.0
"""Weight of the plain subword frequencies against what was counted after a subword."""


class Vocabulary:
    """Classes of subwords by frequency, and how likely each one is after another.

    `before`, `after` and `times` count neighbours in words; the last id stands for the
    border between words as well as for the end of a text, which `ends` counts.

    Pairs inside words may be left out if `rare` says how often each subword ends one of them,
    and `rare_shares`, given the classes, how often each class follows each subword in them.
    Totals and class shares then cover all pairs, and `rare_pairs` finds those whose own
    counts are still to be added.
    """

    def __init__(self, size: int, before: np.ndarray, after: np.ndarray, times: np.ndarray, ends: int,
                 rare: np.ndarray | None = None, rare_shares: Callable[[np.ndarray], np.ndarray] | None = None):
        end = size - 1
        opens, closes = (before == end) & (after != end), after == end
        starts = np.bincount(after[opens], times[opens], size)
        starts[end] = ends
        inner = ~opens & ~closes
        self.rare = np.zeros(size, bool) if rare is None else rare > 0
        weight = starts + np.bincount(after[inner], times[inner], size) + (0 if rare is None else rare) + 1.0
        order = np.argsort(-weight, kind="stable")
        self.size, self.classes, self.inputs = size, np.empty(size, np.int32), np.empty(size, np.int32)
        alone = min(CLASSES // 2, size)
        rest = np.cumsum(weight[order[alone:]])
        self.classes[order[:alone]] = np.arange(alone)
        if len(rest):
            self.classes[order[alone:]] = alone + np.minimum(
                (rest / rest[-1] * (CLASSES - alone)).astype(np.int64), CLASSES - alone - 1)
        near = order[:INPUTS - CLASSES]
        self.inputs[:] = INPUTS - CLASSES + self.classes
        self.inputs[near] = np.arange(len(near))
        self.inputs[end] = INPUTS

        by_pair = np.argsort(before[inner] * size + after[inner])
        first, second, counted = (x[inner][by_pair] for x in (before, after, times.astype(np.float64)))
        self.pairs, self.times = first * size + second, counted
        self.follows = np.zeros(size, bool)
        self.follows[second] = True
        self.any = SMOOTHING * weight / weight.sum()
        self.start = starts / max(starts.sum(), 1)
        self.closed = np.bincount(before[closes], times[closes], size)
        self.closed[end] = starts.sum()
        shares = np.bincount(first * CLASSES + self.classes[second], counted, size * CLASSES).reshape(size, CLASSES) + 0.0
        if rare_shares:
            shares += rare_shares(self.classes)
        self.total = shares.sum(1) + self.closed + SMOOTHING
        for spread, amount in ((self.start, self.closed), (self.any, np.ones(size))):
            shares += amount[:, None] * np.bincount(self.classes, spread, CLASSES)
        self.shares = (shares / self.total[:, None]).astype(np.float32)
        """Probability of every class after each subword."""

    def log_after(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural log probability of `ids`, each after the subword in `before`."""
        found = self._uncounted(before, ids)
        at = np.flatnonzero(self.follows[ids])
        if len(at):
            _, place, known = self._look_up(before[at], ids[at])
            found[at] += np.where(known, self.times[place], 0)
        return np.log(found / self.total[before])

    def rare_pairs(self, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places whose pair may be one left out, the pair (before * size + after) and its weight without a count."""
        at = np.flatnonzero(self.rare[ids] & (before != self.size - 1))
        pair, _, known = self._look_up(before[at], ids[at])
        at, pair = at[~known], pair[~known]
        return at, pair, self._uncounted(before[at], ids[at])

    def _uncounted(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self.closed[before] * self.start[ids] + self.any[ids]

    def _look_up(self, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair = before.astype(np.int64) * self.size + ids
        if not len(self.pairs):
            return pair, np.zeros(len(pair), np.int64), np.zeros(len(pair), bool)
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return pair, place, self.pairs[place] == pair


def _turned(x: np.ndarray) -> np.ndarray:
    """Each matrix transposed, laid out anew: products with it are then several times faster."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


class Attention:
    """One causal self-attention layer with a residual path; weights in one flat vector."""

    SHAPES = {"embed": (INPUTS + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "out": (WIDTH, WIDTH), "head": (WIDTH, CLASSES), "bias": (CLASSES,)}
    PAST = np.tri(WINDOW, dtype=np.float32)
    MASK = np.where(np.tri(WINDOW, dtype=bool), 0, -1e9).astype(np.float32)

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size

    @classmethod
    def new(cls) -> Attention:
        """Random weights that leave the chances of all classes nearly as they are."""
        size = sum(int(np.prod(s)) for s in cls.SHAPES.values())
        model = cls(np.random.default_rng(3).normal(0, 0.1, size).astype(np.float32))
        model.head *= 0.1
        model.bias[:] = 0
        return model

    def _forward(self, inputs: np.ndarray, wanted: np.ndarray, shares: np.ndarray, real: np.ndarray, safe: bool = False):
        """The layer's values, and at the places `real` the wanted class's score, all classes' odds and their sum.

        `shares` has the class probabilities before the context counts, a row for each of these places.
        """
        x = self.embed[inputs] + self.place
        q, k, v = ((x.reshape(-1, WIDTH) @ w).reshape(x.shape) for w in (self.query, self.key, self.value))
        a = (q * WIDTH ** -0.5) @ _turned(k)
        if safe:
            a += self.MASK
            a -= a.max(-1, keepdims=True)
        np.exp(a, out=a)
        a *= self.PAST
        a /= (a.reshape(-1, WINDOW) @ np.ones((WINDOW, 1), a.dtype)).reshape(*a.shape[:2], 1)
        mixed = (a @ v).reshape(-1, WIDTH)[real]
        h = x.reshape(-1, WIDTH)[real] + mixed @ self.out
        z = h @ self.head
        z += self.bias
        if safe:
            z -= z.max(-1, keepdims=True)
        own = z[np.arange(len(z)), wanted]
        odds = np.exp(z, out=z)
        odds *= shares
        total = odds @ np.ones((CLASSES, 1), odds.dtype)
        if not safe and not (np.isfinite(total).all() and total.all()):
            return self._forward(inputs, wanted, shares, real, safe=True)
        return x, q, k, v, a, mixed, h, own, odds, total

    def log_gains(self, inputs: np.ndarray, wanted: np.ndarray, shares: np.ndarray, real: np.ndarray) -> np.ndarray:
        """By how much the context raises the log probability of the wanted classes, at the real places."""
        *_, own, _, total = self._forward(inputs, wanted, shares, real)
        return own - np.log(total[:, 0])

    def gradient(self, inputs: np.ndarray, wanted: np.ndarray, shares: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss over the real places."""
        x, q, k, v, a, mixed, h, _, p, total = self._forward(inputs, wanted, shares, real)
        out = Attention(np.zeros_like(self.flat))
        p /= total
        p[np.arange(len(p)), wanted] -= 1
        p /= max(len(p), 1)
        out.head[:], out.bias[:] = h.T @ p, p.sum(0)
        own = p @ self.head.T
        out.out[:] = mixed.T @ own
        dh, dmixed = np.zeros_like(x), np.zeros_like(x)
        dh.reshape(-1, WIDTH)[real], dmixed.reshape(-1, WIDTH)[real] = own, own @ self.out.T
        da = dmixed @ _turned(v)
        da -= np.einsum("ijk,ijk->ij", da, a)[:, :, None]
        da *= a
        da *= WIDTH ** -0.5
        dq, dk, dv = da @ k, da.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dmixed
        flat = lambda t: t.reshape(-1, WIDTH)
        dx = flat(dh)
        for name, d in (("query", dq), ("key", dk), ("value", dv)):
            getattr(out, name)[:] = flat(x).T @ flat(d)
            dx += flat(d) @ getattr(self, name).T
        out.place[:] = dh.sum(0)
        cells = inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        out.embed[:] = np.bincount(cells.ravel(), dx.ravel(), out.embed.size).reshape(out.embed.shape)
        return out.flat


def windows(ids: np.ndarray, cuts: np.ndarray, vocabulary: Vocabulary, step: int = STEP):
    """Cut consecutive texts into windows: the subword before each place, the wanted class, whether to score it.

    Place `i` of a window reads the subwords before it; the end of a text stands before the next one.
    A window begins `step` subwords after the one before it.
    """
    sizes = np.diff(cuts)
    counts = np.maximum(1, -(-(sizes - WINDOW) // step) + 1) * (sizes > 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (number * step)[:, None] + np.arange(WINDOW)
    inside = place < sizes[text][:, None]
    at = np.minimum(cuts[text][:, None] + place, max(len(ids) - 1, 0))
    before = np.where(place > 0, ids[np.maximum(at - 1, 0)], vocabulary.size - 1)
    fresh = (number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - step)
    return before, vocabulary.classes[ids[at]], inside & fresh, text


def subwords_before(ids: np.ndarray, cuts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The subword before each place of the consecutive texts; the end of a text stands before the next one."""
    last = np.append(vocabulary.size - 1, ids[:-1])[:len(ids)]
    last[cuts[:-1][np.diff(cuts) > 0]] = vocabulary.size - 1
    return last


def score_texts(ids: np.ndarray, cuts: np.ndarray, vocabulary: Vocabulary, model: Attention) -> np.ndarray:
    """Natural log probability of each of the consecutive texts that `cuts` marks in `ids`."""
    before, wanted, scored, text = windows(ids, cuts, vocabulary)
    last = subwords_before(ids, cuts, vocabulary)
    total = np.add.reduceat(np.append(vocabulary.log_after(last, ids), 0), cuts[:-1]) * (np.diff(cuts) > 0)
    for at in range(0, len(before), BATCH):
        part = slice(at, at + BATCH)
        real = np.flatnonzero(scored[part])
        found = model.log_gains(vocabulary.inputs[before[part]], wanted[part].ravel()[real],
                                vocabulary.shares[before[part].ravel()[real]], real)
        total += np.bincount(text[part][real // WINDOW], found, len(total))
    return total


def train(ids: np.ndarray, cuts: np.ndarray, vocabulary: Vocabulary, start: np.ndarray,
          rate: float = RATE) -> tuple[np.ndarray, int]:
    """One pass of Adam over the texts from the given weights; new weights and subwords read.

    The windows learned from do not overlap, so every subword is learned from once.
    """
    before, wanted, scored, _ = windows(ids, cuts, vocabulary, WINDOW)
    order = np.random.default_rng(5).permutation(len(before))
    model = Attention(start.copy())
    mean, square = np.zeros_like(start), np.zeros_like(start)
    steps = -(-len(order) // TRAIN_BATCH)
    for i in range(steps):
        part = order[i * TRAIN_BATCH:(i + 1) * TRAIN_BATCH]
        real = np.flatnonzero(scored[part])
        g = model.gradient(vocabulary.inputs[before[part]], wanted[part].ravel()[real],
                           vocabulary.shares[before[part].ravel()[real]], real)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        pace = rate * (1 - 0.9 * i / steps)
        model.flat -= pace * (mean / (1 - 0.9 ** (i + 1))) / (np.sqrt(square / (1 - 0.99 ** (i + 1))) + 1e-8)
    return model.flat, int(scored.sum())
