"""Context-tree weighting over bytes: tree statistics and predictions.

A text is coded byte by byte, each byte as eight binary decisions, most
significant bit first. Every decision has its own context tree over the
preceding bytes, with a Krichevsky-Trofimov (KT) estimate at each node. The
weighted probability of a node's data is

    Pw(node) = 1/2 KT(zeros, ones) + 1/2 product of Pw over its children,

and KT alone at the greatest depth. A prediction is the posterior mix of the
estimates along the path of contexts. A context that the training data never
reached has no estimate of its own; the deepest one reached answers.

The unit of all tables here is a *gram*: a byte with its ``DEPTH`` preceding
bytes, packed in an integer with the nearest context byte on top. Sorted grams
are thus the context tree in depth-first order, and a group of grams that
share their two nearest context bytes is a whole subtree. The nodes above
those subtrees (at most 257 contexts with 255 decisions each) are computed
once from the subtrees' sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 5
SPLIT = 2  # context bytes that are fixed within one subtree
SYMBOL_BITS = 8


def grams_of(data: np.ndarray) -> np.ndarray:
    """The gram at each position of ``data`` from ``DEPTH`` on."""
    n = len(data) - DEPTH
    wide = data.astype(np.int64)
    code = wide[DEPTH - 1:DEPTH - 1 + n].copy()
    for back in range(2, DEPTH + 1):
        code <<= 8
        code |= wide[DEPTH - back:DEPTH - back + n]
    code <<= 8
    code |= wide[DEPTH:]
    return code


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x >= 1/2, to about 1e-10."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4)
    y = x + 5
    series = (1 / 12 - (1 / 360 - 1 / (1260 * y * y)) / (y * y)) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - shift


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log KT probability of any sequence with these counts."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi)
            - log_gamma(zeros + ones + 1.0))


@dataclass
class Decisions:
    """All nodes of one context depth that decide one bit, sorted by key.

    ``key`` packs the context and the bits of the byte before this one.
    """

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray  # log Pw
    stop: np.ndarray      # posterior probability that the tree ends here


def context_and_bits(code: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """Key of the node that decides ``bit`` for each gram at ``depth``."""
    context = code >> (SYMBOL_BITS * (1 + DEPTH - depth))
    return (context << 8) | (1 << bit) | ((code & 0xFF) >> (8 - bit))


def _sums(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.array([], int)
    return key[starts], *(np.add.reduceat(v[order], starts) if len(key) else v for v in values)


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
    """(log Pw, stop probability) of nodes from counts and children's log Pw."""
    own = kt_log(zeros, ones)
    if below is None:
        return own, np.ones(len(own))
    total = np.logaddexp(own, below)
    return total - np.log(2), np.exp(own - total)


def build(code: np.ndarray, count: np.ndarray, top: int) -> dict[tuple[int, int], Decisions]:
    """The nodes of depths ``top`` to ``DEPTH`` for sorted distinct grams."""
    tree: dict[tuple[int, int], Decisions] = {}
    count = count.astype(np.float64)
    for bit in range(SYMBOL_BITS):
        is_one = ((code >> (7 - bit)) & 1).astype(bool)
        key, zeros, ones = _sums(context_and_bits(code, DEPTH, bit),
                                 np.where(is_one, 0.0, count), np.where(is_one, count, 0.0))
        weighted, stop = weigh(zeros, ones, None)
        tree[DEPTH, bit] = Decisions(key, zeros, ones, weighted, stop)
        for depth in range(DEPTH - 1, top - 1, -1):
            parent = ((key >> 16) << 8) | (key & 0xFF)
            key, zeros, ones, below = _sums(parent, zeros, ones, weighted)
            weighted, stop = weigh(zeros, ones, below)
            tree[depth, bit] = Decisions(key, zeros, ones, weighted, stop)
    return tree


def upper_nodes(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                below: np.ndarray) -> dict[tuple[int, int], Decisions]:
    """The nodes above the subtrees, from sums over each context of one byte."""
    tree: dict[tuple[int, int], Decisions] = {}
    bit_of = np.frexp((key & 0xFF).astype(float))[1] - 1
    for bit in range(SYMBOL_BITS):
        at = bit_of == bit
        k, z, o, b = _sums(key[at], zeros[at], ones[at], below[at])
        weighted, stop = weigh(z, o, b)
        tree[1, bit] = Decisions(k, z, o, weighted, stop)
        k, z, o, b = _sums(k & 0xFF, z, o, weighted)
        weighted, stop = weigh(z, o, b)
        tree[0, bit] = Decisions(k, z, o, weighted, stop)
    return tree


def predict(tree: dict[tuple[int, int], Decisions], code: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last byte after its context."""
    total = np.zeros(len(code))
    for bit in range(SYMBOL_BITS):
        is_one = ((code >> (7 - bit)) & 1).astype(bool)
        chance = np.full(len(code), 0.5)
        mixed, left = np.zeros(len(code)), np.ones(len(code))
        active = np.arange(len(code))
        for depth in range(DEPTH + 1):
            nodes = tree[depth, bit]
            if not len(nodes.key):
                break
            key = context_and_bits(code[active], depth, bit)
            at = np.minimum(np.searchsorted(nodes.key, key), len(nodes.key) - 1)
            known = nodes.key[at] == key
            active, at = active[known], at[known]
            seen = np.where(is_one[active], nodes.ones[at], nodes.zeros[at])
            estimate = (seen + 0.5) / (nodes.zeros[at] + nodes.ones[at] + 1)
            chance[active] = mixed[active] + left[active] * estimate
            mixed[active] += left[active] * nodes.stop[at] * estimate
            left[active] *= 1 - nodes.stop[at]
        total += np.log10(chance)
    return total
