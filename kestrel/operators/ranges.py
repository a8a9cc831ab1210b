"""Sets of whole numbers as ranges: [first, last, first, last, ...], ascending and apart.

A set takes as much room as it has unbroken runs, however many numbers these span.
"""

from __future__ import annotations

from heapq import merge


def single(number: int) -> list[int]:
    return [number, number]


def union(a: list[int], b: list[int]) -> list[int]:
    """All numbers of both sets; runs that touch become one."""
    out: list[int] = []
    for first, last in merge(zip(a[::2], a[1::2]), zip(b[::2], b[1::2])):
        if out and first <= out[-1] + 1:
            out[-1] = max(out[-1], last)
        else:
            out += [first, last]
    return out


def gaps(numbers: list[int], start: int = 0) -> list[tuple[int, int]]:
    """Runs of numbers from ``start`` to the greatest of the set that it lacks."""
    firsts, lasts = numbers[::2], [start - 1, *numbers[1::2]]
    return [(last + 1, first - 1) for last, first in zip(lasts, firsts) if last + 1 < first]
