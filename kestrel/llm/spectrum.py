"""Eigenvalues and eigenvectors of integer covariance matrices, from the exact characteristic polynomial.

The polynomial is found modulo many primes, each by reduction to Hessenberg form,
and put together by the Chinese remainder theorem. All roots of such a matrix are
real and none is negative, so the changes of sign in the coefficients of p(x + a)
are just the number of roots above a (Descartes' rule is exact then), and halving
an interval encloses the k-th root as closely as wanted, repeated roots included.
A component spans the null space of the matrix less its root, which inverse
iteration in long decimals finds.
"""

from __future__ import annotations

import decimal
import random
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate, pairwise
from math import ceil, log2, prod

import numpy as np

ROOT_BITS = 128   # of an enclosed root, counted from the trace
DIGITS = 120      # of the decimals in inverse iteration
STEPS = 3         # of inverse iteration


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide all numbers below 3 * 10^9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return n > 7 and n % 2 == 1 and all(
        (x := pow(base, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))
        for base in (2, 3, 5, 7))


def enough_primes(matrix: list[list[int]]) -> list[int]:
    """Primes below 2^31 whose product exceeds every coefficient of the polynomial."""
    size = len(matrix)
    mean_root = sum(matrix[i][i] for i in range(size)) // size + 1
    bits, found, n = size * log2(mean_root + 1) + 2, [], 2**31
    while 30 * len(found) < bits:  # none of them has fewer than 30 bits
        n -= 1
        if is_prime(n):
            found.append(n)
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """Coefficients of det(xI - matrix) modulo a prime below 2^31, the leading one first."""
    h = np.array([[x % prime for x in row] for row in matrix], np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(1)) % prime
    # by leading minor, coefficients from the constant one up
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    for k in range(size):
        minors[k + 1, 1:] = minors[k, :-1]
        factor = np.zeros(k + 1, np.int64)
        path = 1
        for i in range(k, -1, -1):
            factor[i] = int(h[i, k]) * path % prime
            path = path * int(h[i, i - 1]) % prime if i else 0
        minors[k + 1] = (minors[k + 1] - (factor[:, None] * minors[:k + 1] % prime).sum(0)) % prime
    return minors[size, ::-1].tolist()


def combined(remainders: list[list[int]], primes: list[int]) -> list[int]:
    """Coefficients by the Chinese remainder theorem; their signs alternate, as no root is negative."""
    whole = prod(primes)
    weights = [whole // p * pow(whole // p, -1, p) for p in primes]
    values = [sum(r * w for r, w in zip(column, weights, strict=True)) % whole for column in zip(*remainders, strict=True)]
    return [v - whole if k % 2 and v else v for k, v in enumerate(values)]


def roots_above(polynomial: list[int], a: int) -> int:
    """Number of roots greater than ``a``, for a polynomial with real roots only."""
    row, shifted = polynomial, []
    while row:
        *row, last = accumulate(row, lambda total, c: total * a + c)
        shifted.append(last)
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in pairwise(signs))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots in falling order, in units of 2^-shift, and ``shift``."""
    trace = -polynomial[1]
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << shift * k for k, c in enumerate(polynomial)]
    roots: list[int] = []
    for k in range(1, min(count, roots_above(scaled, 0)) + 1):
        low, high = 0, roots[-1] if roots else trace << shift
        while high - low > 1:  # the root is above low and not above high
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        roots.append(high)
    return roots, shift


def null_vectors(matrix: list[list[int]], roots: list[int], shift: int) -> np.ndarray:
    """A unit vector for each root, one per row; those of equal roots are perpendicular."""
    size = len(matrix)
    with decimal.localcontext(prec=DIGITS):
        found: list[np.ndarray] = []
        exact = np.array([[Decimal(x) for x in row] for row in matrix], object)
        for k, root in enumerate(roots):
            shifted = exact - np.diag([Decimal(root) / 2**shift] * size)
            shifted[~np.eye(size, dtype=bool)] = exact[~np.eye(size, dtype=bool)]
            order, lower_upper = _factored(shifted)
            draw = random.Random(k)
            vector = np.array([Decimal(draw.randint(1, 10**6)) for _ in range(size)], object)
            for _ in range(STEPS):
                vector = _solved(order, lower_upper, vector)
                for other in found:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array([[float(x) for x in vector] for vector in found]).reshape(len(roots), size)


def _factored(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU factors with row exchanges; a pivot of nought becomes a tiny one."""
    a, order = matrix.copy(), np.arange(len(matrix))
    tiny = max(abs(a).max(), Decimal(1)) * Decimal(10) ** (10 - DIGITS)
    for k in range(len(a)):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] = a[k + 1:, k + 1:] - np.outer(a[k + 1:, k], a[k, k + 1:])
    return order, a


def _solved(order: np.ndarray, factors: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = right[order]
    for k in range(1, len(x)):
        x[k] = x[k] - factors[k, :k] @ x[:k]
    for k in range(len(x) - 1, -1, -1):
        x[k] = (x[k] - (factors[k, k + 1:] @ x[k + 1:] if k + 1 < len(x) else 0)) / factors[k, k]
    return x
