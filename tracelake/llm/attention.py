"""A small causal self-attention model over subword ids, in NumPy.

An id is predicted by the yes-or-no choices that lead to it in a Huffman tree over all ids, so that an exact probability
costs about as many steps as the id has bits. Each choice starts from the pair counts of the training texts; attention adds to it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

WINDOW, STRIDE = 64, 56  # positions of a window, and how far the next one starts after it
WIDTH = 16
BATCH = 32
SLOPE = 0.5  # by how much attention falls with each position further back
DISCOUNT = 0.75  # taken from the count of every pair that occurs, and shared out among all ids by their frequency
NEAR = 128  # choices next to the root, which most ids share
TABLE_CELLS = 1 << 23  # of the table of pair counts; with more ids than fit, the rarest share a row as the former of a pair

Weights = dict[str, np.ndarray]


@dataclass
class Tree:
    """The choices that lead to each id; ids that no training text holds share a leaf, where all are equally likely."""

    row: np.ndarray  # of each id: 0 for the most frequent one; the last two rows are of unseen ids and of the start of a text
    begin: np.ndarray  # of each row: where its choices begin in ``node`` and ``side``
    length: np.ndarray
    node: np.ndarray
    side: np.ndarray  # 1 or -1
    group: np.ndarray  # of each row: its column in ``pairs``
    pairs: np.ndarray  # per node and former id: the log odds of side 1
    unseen: float  # log probability of an id in the leaf of unseen ones


def ranked(ids: np.ndarray, n: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of each id up to ``start``, which stands before a text, and the columns of the rows in the pair table."""
    row = np.full(start + 1, len(ids), np.int32)
    row[ids[np.lexsort((ids, -n))]] = np.arange(len(ids))
    row[start] = len(ids) + 1
    columns = min(len(ids) + 2, max(2, TABLE_CELLS // (len(ids) + 1)))
    group = np.minimum(np.arange(len(ids) + 2), columns - 2)
    group[-1] = columns - 1
    return row, group


def build_tree(row: np.ndarray, group: np.ndarray, size: int, former: np.ndarray, latter: np.ndarray, n: np.ndarray) -> Tree:
    """The tree for a vocabulary of ``size`` ids, from how often the id of row ``latter`` follows one of column ``former``."""
    leaves = len(group) - 1
    counts = np.zeros((2 * leaves - 1, group[-1] + 1), np.float32)
    np.add.at(counts, (latter, former), n)
    single = counts[:leaves].sum(1, dtype=np.float64)
    single[-1] = 0.5 + (single == 1).sum()  # as many unseen ids are to be expected as were seen once
    spared = DISCOUNT * (counts[:leaves] > 0).sum(0) + 1
    counts[:leaves] = np.maximum(counts[:leaves] - DISCOUNT, 0) + np.outer(single / single.sum(), spared)
    heap = [(c, i) for i, c in enumerate(single.tolist())]
    heapq.heapify(heap)
    parent, side = np.zeros(2 * leaves - 1, np.int64), np.ones(2 * leaves - 1, np.int8)
    pairs = np.zeros((leaves - 1, counts.shape[1]), np.float32)
    for node in range(leaves, 2 * leaves - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[left, right]], side[left] = node, -1
        counts[node] = counts[left] + counts[right]
        pairs[2 * leaves - 2 - node] = np.log(counts[right] / counts[left])
        heapq.heappush(heap, (a + b, node))
    paths: list[list[int]] = []
    for at in range(leaves):
        path = []
        while at != 2 * leaves - 2:
            path.append(at)
            at = parent[at]
        paths.append(path)
    steps = np.array([at for path in paths for at in path], np.int64)
    length = np.array([len(path) for path in paths])
    unseen = -float(np.log(max(1, size - leaves + 1)))
    return Tree(row, np.cumsum(length) - length, length, 2 * leaves - 2 - parent[steps], side[steps].astype(np.float32), group, pairs, unseen)


def initial_weights(tree: Tree, seed: int = 5) -> Weights:
    """Starts as the pair model alone: the attention output counts for nothing until it is trained."""
    rng = np.random.RandomState(seed)
    small = lambda *shape: (rng.standard_normal(shape) / 4).astype(np.float32)
    return {"embed": small(len(tree.group), WIDTH) * 0.6, "query": small(WIDTH, WIDTH), "key": small(WIDTH, WIDTH), "value": small(WIDTH, WIDTH) * 2, "last": small(WIDTH, WIDTH), "out": np.zeros((len(tree.pairs), WIDTH), np.float32)}


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over concatenated sequences: the sequence of each, its positions, and which it scores.

    Every window but a sequence's first leaves the positions to its predecessor that this one has scored, so
    each position is scored once, and after the first window with ``WINDOW - STRIDE`` positions before it at least.
    """
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    sequence = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(sequence)) - np.repeat(np.cumsum(count) - count, count)
    offset = nth[:, None] * STRIDE + np.arange(WINDOW)
    scored = (offset < lengths[sequence][:, None]) & ((nth[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
    begin = (np.cumsum(lengths) - lengths)[sequence][:, None]
    return sequence, begin + np.minimum(offset, lengths[sequence][:, None] - 1), scored


_BACK = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
_DISTANCE = np.where(_BACK < 0, -1e9, -SLOPE * _BACK).astype(np.float32)  # nothing is seen of what follows, and less of what is far


def forward(w: Weights, tree: Tree, before: np.ndarray, target: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Log probabilities of the counted targets, each from the ids before it in its window."""
    rows = tree.row[before]
    x = w["embed"].take(rows, 0)
    q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
    a = q @ k.transpose(0, 2, 1)
    a *= WIDTH**-0.5
    np.clip(a, -30, 30, out=a)
    a += _DISTANCE
    np.exp(a, out=a)
    a /= a.sum(-1, keepdims=True)
    h = a @ v
    h += x @ w["last"]
    read = h[counted]
    leaf = tree.row[target[counted]]
    length = tree.length[leaf]
    of = np.repeat(np.arange(len(leaf)), length)
    step = np.arange(len(of)) + np.repeat(tree.begin[leaf] - np.cumsum(length) + length, length)
    node, side = tree.node.take(step), tree.side.take(step)
    # The choices near the root are part of most paths, so they are computed for all positions; the others where they occur.
    near, far = node < NEAR, np.flatnonzero(node >= NEAR)
    top = w["out"][:NEAR]
    odds = (read @ top.T).ravel().take(np.where(near, of * len(top) + node, 0)) if len(top) else np.zeros(0, np.float32)
    odds[far] = np.einsum("ij,ij->i", read.take(of[far], 0), w["out"].take(node[far], 0))
    odds += tree.pairs.ravel().take(node * tree.pairs.shape[1] + tree.group[rows[counted]].take(of))
    odds *= side
    wrong = 1 / (1 + np.exp(np.clip(odds, -60, 60)))  # the probability of the other side
    logp = np.bincount(of, np.log(np.maximum(1 - wrong, 1e-30)), len(leaf)) + tree.unseen * (leaf == len(tree.length) - 1)
    return logp, (rows, x, q, k, v, a, h, read, of, node, near, far, -wrong * side)


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(at, column, size) for column in values.T], 1).astype(np.float32)


def gradients(w: Weights, tree: Tree, before: np.ndarray, target: np.ndarray, counted: np.ndarray) -> Weights:
    """Gradients of the mean negative log probability of the counted targets."""
    logp, (rows, x, q, k, v, a, h, read, of, node, near, far, d) = forward(w, tree, before, target, counted)
    d = (d / max(1, len(logp))).astype(np.float32)
    top = w["out"][:NEAR]
    spread = np.zeros((len(logp), len(top)), np.float32)
    spread.ravel()[(of * len(top) + node)[near]] = d[near]
    of, node, d = of[far], node[far], d[far, None]
    out = _sums(node, d * read.take(of, 0), len(w["out"]))
    out[:NEAR] += spread.T @ read
    dh = np.zeros_like(h)
    dh[counted] = spread @ top + _sums(of, d * w["out"].take(node, 0), len(logp))
    da = dh @ v.transpose(0, 2, 1)
    da -= (da * a).sum(-1, keepdims=True)
    da *= a
    da *= WIDTH**-0.5
    dq, dk, dv = da @ k, da.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
    flat = lambda m: m.reshape(-1, WIDTH)
    dx = dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T + dh @ w["last"].T
    inner = {n: flat(x).T @ flat(g) for n, g in (("query", dq), ("key", dk), ("value", dv), ("last", dh))}
    return inner | {"embed": _sums(rows.ravel(), flat(dx), len(w["embed"])), "out": out}


def train(w: Weights, tree: Tree, before: np.ndarray, target: np.ndarray, counted: np.ndarray, rate: float = 0.04, batch: int = 32) -> Weights:
    """One pass of Adam over windows, in steps that grow at first and shrink towards its end."""
    w = {n: m.copy() for n, m in w.items()}
    mean, spread = ({n: np.zeros_like(m) for n, m in w.items()} for _ in range(2))
    for step, i in enumerate(range(0, len(before), batch), 1):
        pace = rate * min(1, step / 10) * (1 - i / len(before))
        for n, g in gradients(w, tree, before[i : i + batch], target[i : i + batch], counted[i : i + batch]).items():
            mean[n] += 0.1 * (g - mean[n])
            spread[n] += 0.01 * (g * g - spread[n])
            w[n] -= (pace * (mean[n] / (1 - 0.9**step)) / (np.sqrt(spread[n] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def log_probabilities(w: Weights, tree: Tree, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The natural log probability of each concatenated sequence, every id scored once."""
    total = np.zeros(len(lengths))
    before = previous(symbols, lengths, len(tree.row) - 1)
    sequence, at, scored = windows(lengths)
    for i in range(0, len(sequence), BATCH):
        rows, counted = at[i : i + BATCH], scored[i : i + BATCH]
        logp, _ = forward(w, tree, before[rows], symbols[rows], counted)
        total += np.bincount(np.repeat(sequence[i : i + BATCH], counted.sum(1)), logp, len(lengths))
    return total


def previous(symbols: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """The symbol before each one, ``start`` before the first of a sequence."""
    before = np.concatenate([[start], symbols[:-1]])
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = start
    return before
