"""A small causal self-attention model in numpy, over a reduced set of subword symbols.

The last two symbols and what an attention head gathers from all earlier ones in
reach give a hidden vector. The head looks back once for every ``STEP`` symbols.
The hidden vector predicts the group of the next symbol and then its class in the
group. Frequent symbols are classes of their own; the others share a class with symbols of
similar frequency and have their corpus share within it. A group holds either
symbols that open a word or symbols that go on with one, so the chance that a word ends is a sum of group chances.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SYMBOLS = 4096
GROUPS = 16
MEMBERS = GROUPS  # classes of a group
SHARED = 32  # classes of rarer symbols, for those that open a word and for the others
DIM = 16
WINDOW = 32
STRIDE = 24  # symbols that a window scores, its last ones; those before them are context only
STEP = 3
END = 0
AT_ONCE = 256  # windows

SHAPES = {"symbol": (SYMBOLS, DIM), "place": (WINDOW, DIM), "look": (DIM, DIM), "own": (DIM, DIM),
          "before": (DIM, DIM), "seen": (DIM, DIM), "group": (DIM, GROUPS), "member": (GROUPS, DIM, MEMBERS),
          "group_bias": (GROUPS,), "member_bias": (GROUPS, MEMBERS)}
SIZE = sum(map(math.prod, SHAPES.values()))
OUTPUTS = slice(SIZE - (DIM + 1) * GROUPS * (MEMBERS + 1), SIZE)  # the weights behind the hidden vector
_CAUSAL = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))[-STRIDE::STEP]
_ONES = np.ones(WINDOW, dtype=np.float32)


@dataclass
class Classes:
    """Each symbol's class (``MEMBERS`` to a group) and log share of it, and which groups hold symbols that open a word."""

    of: np.ndarray
    share: np.ndarray
    opening: np.ndarray
    weight: np.ndarray


def sort_into_classes(counts: np.ndarray, opens: np.ndarray) -> Classes:
    """Classes for symbols by how often they occur and whether they open a word; each kind has half of the groups."""
    counts = counts + 0.5
    of, half = np.empty(len(counts), np.int64), GROUPS * MEMBERS // 2
    for side, first in ((True, 0), (False, half)):
        order = np.flatnonzero(opens == side)
        order = order[np.argsort(-counts[order], kind="stable")]
        single, rest = order[:half - SHARED], order[half - SHARED:]
        of[single] = first + np.arange(len(single))
        mass = np.cumsum(counts[rest])
        of[rest] = first + half - SHARED + (np.minimum(SHARED * mass // (mass[-1] + 1), SHARED - 1) if len(rest) else 0)
    weight = np.bincount(of, counts, GROUPS * MEMBERS)
    return Classes(of, np.log(counts / weight[of]).astype(np.float32), np.arange(GROUPS) < GROUPS // 2, weight)


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The parameters by name, as views of one flat array."""
    result, at = {}, 0
    for name, shape in SHAPES.items():
        size = math.prod(shape)
        result[name] = flat[at:at + size].reshape(shape)
        at += size
    return result


def initial(classes: Classes, seed: int = 1) -> np.ndarray:
    """Random weights; the biases say how often each group and class occurs. A class without symbols has no chance."""
    flat = (np.random.default_rng(seed).normal(0, 0.3, SIZE)).astype(np.float32)
    weight = classes.weight.reshape(GROUPS, MEMBERS)
    total = np.maximum(weight.sum(axis=1), 1e-9)
    views(flat)["group_bias"][:] = np.log(total / total.sum())
    views(flat)["member_bias"][:] = np.log(np.maximum(weight / total[:, None], 1e-9))
    return flat


def _weights(p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The weights of ``STEP`` hidden vectors at once, from the symbols around and what the head gathered, and those of all classes.

    Each group's classes stand beside the groups, with the biases as a last row.
    """
    hidden = np.zeros((STEP + 2, DIM, STEP, DIM), np.float32)
    for k in range(STEP):
        hidden[k, :, k], hidden[k + 1, :, k], hidden[-1, :, k] = p["before"], p["own"], p["seen"]
    output = np.empty((GROUPS, DIM + 1, GROUPS + MEMBERS), np.float32)
    output[:, :DIM, :GROUPS], output[:, DIM, :GROUPS] = p["group"], p["group_bias"]
    output[:, :DIM, GROUPS:], output[:, DIM, GROUPS:] = p["member"], p["member_bias"]
    return hidden.reshape((STEP + 2) * DIM, -1), output


def log_chances(flat: np.ndarray, classes: Classes, windows: np.ndarray, counted: np.ndarray | None = None,
                gradient: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of the last ``STRIDE`` symbols of each window, each given those before it,
    and of any symbol that opens a word in its place.

    ``windows`` has ``WINDOW`` + 1 symbols a row. A given ``gradient`` receives
    that of the mean log loss over the ``counted`` ones among the predictions.
    """
    p, n, count = views(flat), len(windows), len(windows) * STRIDE
    hidden, output = _weights(p)
    x = p["symbol"].take(windows[:, :-1], axis=0)
    x += p["place"]
    around = np.empty((n, STRIDE // STEP, (STEP + 2) * DIM), np.float32)  # the symbols of a step, the one before, what is gathered
    around[:, :, :DIM] = x[:, -STRIDE - 1:-1:STEP]
    around[:, :, DIM:-DIM] = x[:, -STRIDE:].reshape(n, -1, STEP * DIM)
    by_step = around.reshape(-1, (STEP + 2) * DIM)
    asking = by_step[:, DIM:2 * DIM]
    query = (asking @ p["look"]).reshape(n, -1, DIM)
    turned = np.ascontiguousarray(x.transpose(0, 2, 1))
    share = query @ turned
    np.exp(np.minimum(share, 30, out=share), out=share)
    share *= _CAUSAL
    share /= (share.reshape(-1, WINDOW) @ _ONES).reshape(n, -1, 1)
    around[:, :, -DIM:] = share @ x
    sums = (by_step @ hidden).reshape(count, DIM)
    size = np.abs(sums)
    size += 1
    h = np.ones((count, DIM + 1), np.float32)  # the last entry is for the biases
    np.divide(sums, size, out=h[:, :DIM])

    symbol = windows[:, -STRIDE:].ravel()
    of = classes.of.take(symbol)
    group = of // MEMBERS
    order = np.argsort(group.astype(np.uint8), kind="stable")  # each group's predictions side by side
    ends = np.append(0, np.cumsum(np.bincount(group, minlength=GROUPS)))
    runs = [(k, slice(ends[k], ends[k + 1])) for k in range(GROUPS) if ends[k] < ends[k + 1]]
    h = h.take(order, axis=0)
    chances = np.empty((count, GROUPS + MEMBERS), np.float32)
    for k, run in runs:
        np.matmul(h[run], output[k], out=chances[run])
    np.exp(chances, out=chances)
    opens = chances[:, :GROUPS // 2] @ _ONES[:GROUPS // 2]
    total = chances[:, GROUPS // 2:GROUPS] @ _ONES[:GROUPS // 2] + opens
    within = chances[:, GROUPS:] @ _ONES[:MEMBERS]
    row = np.arange(0, chances.size, GROUPS + MEMBERS)
    member = row + (of - (MEMBERS * group - GROUPS)).take(order)
    group = row + group.take(order)
    each = chances.reshape(-1)
    logs, opening = np.empty(count, np.float32), np.empty(count, np.float32)
    logs[order] = np.log(each.take(group) / total * (each.take(member) / within))
    logs += classes.share.take(symbol)
    opening[order] = np.log(opens / total)
    if gradient is not None:
        g, part = views(gradient), counted.ravel().take(order) * np.float32(1 / max(1, np.count_nonzero(counted)))
        halves = chances.reshape(count, 2, MEMBERS)  # a view: the groups, as many as a group has members, and the members
        halves *= np.stack([part / total, part / within], axis=1)[:, :, None]
        each[group] -= part
        each[member] -= part
        back, of_output = np.empty_like(h), np.zeros_like(output)
        for k, run in runs:
            np.matmul(h[run].T, chances[run], out=of_output[k])
            np.matmul(chances[run], output[k].T, out=back[run])
        of_group = of_output[:, :, :GROUPS].sum(axis=0)
        g["group"] += of_group[:DIM]
        g["group_bias"] += of_group[DIM]
        g["member"] += of_output[:, :DIM, GROUPS:]
        g["member_bias"] += of_output[:, DIM, GROUPS:]
        slope = np.empty_like(sums)
        slope[order] = back[:, :DIM]
        slope /= size
        slope /= size
        slope = slope.reshape(-1, STEP * DIM)
        of_hidden = (slope.T @ by_step).reshape(STEP, DIM, STEP + 2, DIM)
        for k in range(STEP):
            g["before"] += of_hidden[k, :, k].T
            g["own"] += of_hidden[k, :, k + 1].T
            g["seen"] += of_hidden[k, :, -1].T
        of_around = slope @ hidden.T
        of_gathered = of_around[:, -DIM:].reshape(n, -1, DIM)
        of_share = of_gathered @ turned
        of_share -= ((of_share * share).reshape(-1, WINDOW) @ _ONES).reshape(n, -1, 1)
        of_share *= share
        of_query = (of_share @ x).reshape(-1, DIM)
        g["look"] += asking.T @ of_query
        of_around[:, DIM:2 * DIM] += of_query @ p["look"].T
        of_around = of_around.reshape(n, -1, (STEP + 2) * DIM)
        of_x = np.concatenate([share, of_share], axis=1).transpose(0, 2, 1) @ np.concatenate([of_gathered, query], axis=1)
        late = of_x[:, -STRIDE:].reshape(n, -1, STEP * DIM)  # a view
        late += of_around[:, :, DIM:-DIM]
        of_x[:, -STRIDE - 1:-1:STEP] += of_around[:, :, :DIM]
        g["place"] += of_x.sum(axis=0)
        seen = windows[:, :-1].ravel()
        often = np.bincount(seen, minlength=SYMBOLS)
        found = np.flatnonzero(often)
        order = np.argsort(seen.astype(np.uint16), kind="stable")
        g["symbol"][found] += np.add.reduceat(of_x.reshape(-1, DIM).take(order, axis=0), (np.cumsum(often) - often)[found], axis=0)
    return logs.reshape(-1, STRIDE), opening.reshape(-1, STRIDE)


def train(flat: np.ndarray, classes: Classes, windows: np.ndarray, counted: np.ndarray, rate: float, size: int = 256,
          seed: int = 1) -> np.ndarray:
    """One pass of Adam steps over the windows in random order, for all weights."""
    flat = flat.copy()
    mean, square, gradient, change = (np.zeros_like(flat) for _ in range(4))
    steps = max(1, len(windows) // size)
    for step, rows in enumerate(np.array_split(np.random.default_rng(seed).permutation(len(windows)), steps)):
        gradient[:] = 0
        log_chances(flat, classes, windows[rows], counted[rows], gradient)
        mean *= 0.9
        mean += np.multiply(gradient, 0.1, out=change)
        square *= 0.99
        square += np.multiply(np.multiply(gradient, 0.01, out=change), gradient, out=change)
        now = rate * (1 - step / steps) / (1 - 0.9 ** (step + 1)) * (1 - 0.99 ** (step + 1)) ** 0.5
        np.sqrt(square, out=change)
        change += 1e-8
        np.divide(mean, change, out=change)
        change *= now
        flat -= change
    return flat


def cut_windows(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts, which predict each symbol once, and marks for the predictions that are real.

    ``bounds`` are the texts' places in ``symbols``. End marks stand before each text and fill its last window.
    """
    lengths = np.diff(bounds)
    count = -(-lengths // STRIDE)
    before = WINDOW - STRIDE + 1
    sizes = before + count * STRIDE
    first = np.cumsum(sizes) - sizes
    stream = np.full(int(sizes.sum()), END, dtype=np.int64)
    real = np.arange(len(symbols)) + np.repeat(first + before - bounds[:-1], lengths)
    stream[real] = symbols
    text = np.repeat(np.arange(len(lengths)), count)
    start = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    counted = np.arange(STRIDE) + (start - first[text])[:, None] < lengths[text][:, None]
    return stream[start[:, None] + np.arange(WINDOW + 1)], counted


def score_symbols(flat: np.ndarray, classes: Classes, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of every symbol, given those before it in its text, and that a word opens in its place."""
    windows, counted = cut_windows(symbols, bounds)
    parts = [log_chances(flat, classes, windows[at:at + AT_ONCE]) for at in range(0, len(windows), AT_ONCE)]
    return tuple(np.concatenate([part[k] for part in parts])[counted] if parts else np.zeros(0) for k in (0, 1))
