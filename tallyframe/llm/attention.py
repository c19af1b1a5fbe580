"""A small causal self-attention language model in numpy over subword ids.

A token's class is predicted from the tokens before it: embeddings, one attention layer with
a learned weight for each distance, and one hidden layer.  The token's share within its class
completes its probability, of which a part comes from the token's share of the corpus.  Classes hold tokens that stand beside the same neighbours, and
frequent tokens have one of their own; this keeps the output small.

A sequence is cut into blocks.  The queries of a block see its own keys up to themselves and
those of the block before, so windows overlap and each token is scored once, with 16 to 31
tokens of context behind it where the sequence has so many.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

BLOCK = 16
WIDTH, HIDDEN = 24, 48
SINGLES, CLUSTERS = 88, 39
#: Part of a token's probability that comes from its share of the corpus alone.
COUNTED = 0.1
#: Columns of neighbour counts: 512 frequent tokens and all others, on either side; and what they shrink to.
BESIDE, POINT = 2 * 513, 48


def by_frequency(counts: np.ndarray) -> np.ndarray:
    """The token ids that occur, most frequent first."""
    return np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]


def neighbours(tokens: np.ndarray, seen: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """How often tokens without a class of their own stand behind and before each of the most frequent ones.

    Counts come with their cells, token id * BESIDE + column; ``seen`` is in order of frequency.
    """
    rank = np.full(vocabulary, 512)
    rank[seen[:512]] = np.arange(min(512, len(seen)))
    shared = np.ones(vocabulary, bool)
    shared[seen[:SINGLES]] = False
    cells = [own[shared[own]] * BESIDE + rank[other[shared[own]]] + shift
             for own, other, shift in ((tokens[1:], tokens[:-1], 0), (tokens[:-1], tokens[1:], BESIDE // 2))]
    return np.unique(np.concatenate(cells), return_counts=True)


def likeness(beside: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A point for each row of neighbour counts, near those of like rows; ``columns`` are the sums over all tokens."""
    # Neighbours count as far as they are unlike chance.
    expected = beside.sum(1, keepdims=True) * columns / columns.sum()
    points = np.log1p(beside / (expected + 0.5)) @ np.random.default_rng(2).normal(size=(BESIDE, POINT))
    return (points / (np.sqrt((points**2).sum(1, keepdims=True)) + 1e-9)).astype(np.float32)


def token_classes(counts: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token id, and the log of its share in that class, from its count and its point."""
    seen = by_frequency(counts)
    classes = np.full(len(counts), SINGLES + CLUSTERS)
    classes[seen[:SINGLES]] = np.arange(min(SINGLES, len(seen)))
    rest = seen[SINGLES:]
    if len(rest):
        points = points[rest]
        centres = points[:CLUSTERS].copy()
        for _ in range(12):
            own = (points @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, points * np.log1p(counts[rest])[:, None].astype(np.float32))
            centres = sums / (np.sqrt((sums**2).sum(1, keepdims=True)) + 1e-9)
        classes[rest] = SINGLES + own
    mass = counts + 0.05
    return classes, np.log(mass / np.bincount(classes, mass)[classes]).astype(np.float32)


def blocks(tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Sequences in rows of BLOCK: positions in ``tokens`` (-1 for padding), and whether a row begins a sequence."""
    rows = -(-lengths // BLOCK)
    begins = np.cumsum(rows) - rows
    place = np.full((int(rows.sum()), BLOCK), -1)
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place.reshape(-1)[np.repeat(begins * BLOCK, lengths) + inside] = np.repeat(starts, lengths) + inside
    first = np.zeros(len(place), bool)
    first[begins[lengths > 0]] = True
    return place, first


def _exp(x: np.ndarray) -> np.ndarray:
    """exp() in place; rows are first lowered by their largest value if any is large."""
    if x.max(initial=0) > 60:
        x -= x.max(-1, keepdims=True)
    return np.exp(x, out=x)


_AHEAD = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :]  # distance from query to key


@dataclass
class Model:
    classes: np.ndarray
    share: np.ndarray
    #: Natural log of each token's share of the corpus; of an even share if there is no corpus.
    chance: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, counts: np.ndarray, points: np.ndarray) -> Model:
        vocabulary, rng = len(counts), np.random.default_rng(4)
        draw = lambda *shape, size: rng.normal(0, size, shape).astype(np.float32)
        classes, share = token_classes(counts, points)
        with np.errstate(divide="ignore"):
            chance = np.log(counts / counts.sum() if counts.any() else np.full(vocabulary, 1 / vocabulary)).astype(np.float32)
        frequency = np.log(np.bincount(classes, counts, SINGLES + CLUSTERS + 1) + 0.1)
        return cls(classes, share, chance, {
            # What a token adds to the embedding of its class.
            "embed": np.zeros((vocabulary, WIDTH), np.float32),
            "group": draw(SINGLES + CLUSTERS + 1, WIDTH, size=0.3),
            "query": draw(WIDTH, WIDTH, size=0.2), "key": draw(WIDTH, WIDTH, size=0.2), "value": draw(WIDTH, WIDTH, size=0.2),
            "distance": np.zeros(2 * BLOCK, np.float32),
            "hidden": draw(2 * WIDTH, HIDDEN, size=0.15), "shift": np.zeros(HIDDEN, np.float32),
            "out": draw(HIDDEN, SINGLES + CLUSTERS + 1, size=0.1), "bias": (frequency - frequency.max()).astype(np.float32),
        })

    def forward(self, inputs: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Activations for rows of BLOCK input ids; each row follows the one before unless it is a ``first``."""
        w = self.weights
        x = w["embed"][inputs]
        if "group" in w:
            x += w["group"][self.classes[inputs]]
        q, k, v = x @ (w["query"] / np.float32(np.sqrt(WIDTH))), x @ w["key"], x @ w["value"]
        before = lambda a: np.concatenate([np.concatenate([np.zeros_like(a[:1]), a[:-1]]), a], axis=1)
        k, v = before(k), before(v)
        score = q @ k.transpose(0, 2, 1) + np.where(_AHEAD >= 0, w["distance"][np.clip(_AHEAD, 0, 2 * BLOCK - 1)], -1e9).astype(np.float32)
        score[first, :, :BLOCK] = -1e9
        _exp(score)
        score /= score @ np.ones((2 * BLOCK, 1), np.float32)
        both = np.concatenate([x, score @ v], axis=2).reshape(-1, 2 * WIDTH)
        hidden = both @ w["hidden"]
        hidden += w["shift"]
        np.maximum(0, hidden, out=hidden)
        logits = hidden @ w["out"]
        logits += w["bias"]
        return {"x": x, "q": q, "k": k, "v": v, "attend": score, "both": both, "hidden": hidden,
                "logits": logits}

    def log_probability(self, inputs: np.ndarray, targets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log of the probability of every target given the inputs up to its place."""
        logits = self.forward(inputs, first)["logits"]
        flat = targets.reshape(-1)
        chosen = logits[np.arange(len(flat)), self.classes[flat]]
        shift = logits.max(1) if logits.max() > 60 else np.float32(0)
        total = np.log(_exp(logits) @ np.ones(logits.shape[1], np.float32)) + shift
        attended = chosen - total + self.share[flat]
        return np.logaddexp(attended + np.log(1 - COUNTED), self.chance[flat] + np.log(COUNTED)).reshape(targets.shape)

    def gradients(self, inputs, targets, first, counts) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over the targets that ``counts`` marks."""
        w, f = self.weights, self.forward(inputs, first)
        p, share = _exp(f["logits"]), (counts.reshape(-1) / counts.sum()).astype(np.float32)
        p *= (share / (p @ np.ones(p.shape[1], np.float32)))[:, None]
        p[np.arange(len(p)), self.classes[targets.reshape(-1)]] -= share
        g = {"out": f["hidden"].T @ p, "bias": p.sum(0)}
        back = (p @ w["out"].T) * (f["hidden"] > 0)
        g |= {"hidden": f["both"].T @ back, "shift": back.sum(0)}
        back = (back @ w["hidden"].T).reshape(*inputs.shape, 2 * WIDTH)
        dx, mixed = back[..., :WIDTH].copy(), back[..., WIDTH:]
        dv = f["attend"].transpose(0, 2, 1) @ mixed
        da = mixed @ f["v"].transpose(0, 2, 1)
        # The mean of ``da`` under the attention is also the product of what came out and its slope.
        da -= (f["both"].reshape(mixed.shape[0], BLOCK, -1)[..., WIDTH:] * mixed).sum(2, keepdims=True)
        ds = np.multiply(da, f["attend"], out=da)
        g["distance"] = np.bincount(np.clip(_AHEAD, 0, None).ravel(), ds.sum(0).ravel() * (_AHEAD >= 0).ravel(), 2 * BLOCK).astype(np.float32)
        dq, dk = ds @ f["k"] / np.float32(np.sqrt(WIDTH)), ds.transpose(0, 2, 1) @ f["q"]
        # Keys and values of a row serve the row itself and the next one.
        own = lambda a: a[:, BLOCK:] + np.concatenate([a[1:, :BLOCK], np.zeros_like(a[:1, :BLOCK])])
        for name, d in (("query", dq), ("key", own(dk)), ("value", own(dv))):
            g[name] = f["x"].reshape(-1, WIDTH).T @ d.reshape(-1, WIDTH)
            dx += d @ w[name].T
        g["embed"] = (inputs.reshape(-1), dx.reshape(-1, WIDTH))
        return g


class Trainer:
    """Fits a copy of a model's weights to one run of sequences after another, with Adam."""

    def __init__(self, model: Model, rate: float):
        self._start, self._rate, self._steps = model.weights, rate, 0
        self.model = replace(model, weights={k: v.copy() for k, v in model.weights.items()})
        self._m = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self._s = {k: np.zeros_like(v) for k, v in model.weights.items()}
        #: Steps that changed each token's embedding.
        self._met = np.zeros(len(model.classes), np.float32)

    def read(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: int = 128) -> None:
        """One pass over sequences that begin with a token to start from."""
        model, m, s = self.model, self._m, self._s
        place, first = blocks(tokens, starts, lengths - 1)
        for start in np.random.default_rng(6).permutation(np.arange(0, len(place), rows)):
            at, new = place[start : start + rows], first[start : start + rows].copy()
            new[0] = True
            real = at >= 0
            g = model.gradients(tokens[np.maximum(at, 0)], tokens[np.maximum(at, 0) + 1], new, real)
            self._steps += 1
            pace = self._rate * min(1, self._steps / 50)
            ids, slopes = g.pop("embed")
            order = np.argsort(ids, kind="stable")
            heads = np.flatnonzero(np.diff(ids[order], prepend=-1))
            touched = ids[order[heads]]
            self._met[touched] += 1
            summed = np.add.reduceat(slopes[order], heads)
            # Sums over the tokens of each class, as a product with their memberships.
            members = (model.classes[touched] == np.arange(SINGLES + CLUSTERS + 1)[:, None]).astype(np.float32)
            g["group"] = members @ summed
            for name, slope, part in [("embed", summed, touched), *((k, v, ...) for k, v in g.items())]:
                m[name][part] = 0.9 * m[name][part] + 0.1 * slope
                s[name][part] = 0.99 * s[name][part] + 0.01 * slope * slope
                model.weights[name][part] -= pace * m[name][part] / (np.sqrt(s[name][part]) + 1e-7)

    def changes(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """What was added to the weights, times the steps behind it, and those steps; both can be summed over trainers."""
        found = {}
        for name, now in self.model.weights.items():
            steps = self._met[:, None] if name == "embed" else np.float32(self._steps)
            found[name] = ((now - self._start[name]) * steps, steps)
        return found


def add_changes(a: dict, b: dict) -> dict:
    return {k: (a[k][0] + b[k][0], a[k][1] + b[k][1]) for k in a}


def averaged(model: Model, changes: dict) -> Model:
    """The model with the mean of all trainers' changes; each token's embedding moves by those that met it."""
    return replace(model, weights={
        k: v + changes[k][0] / np.maximum(1, changes[k][1]) for k, v in model.weights.items()})


def finished(model: Model) -> Model:
    """The model with the embeddings of classes added to those of their tokens."""
    weights = dict(model.weights)
    weights["embed"] = weights["embed"] + weights.pop("group")[model.classes]
    return replace(model, weights=weights)
