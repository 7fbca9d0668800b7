"""Hilbert curve indexing: a locality-preserving ordering of the cells in a square grid."""

from __future__ import annotations

import json
from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

CURVE_CELLS = 2**16
_NIBBLE_SHIFTS = (12, 8, 4, 0)


def hilbert_index(x: Column, y: Column) -> Column:
    """Compute a cell's Hilbert index from the low 16 bits of its integer coordinates."""
    transitions = F.from_json(F.lit(_build_transition_table()), "array<int>")

    def apply_transition(acc: Column, nibble_pair: Column) -> Column:
        return (
            F.shiftright(acc, 2) * 1024
            + transitions[(acc % 4 * 256 + nibble_pair).cast("int")]
        )

    nibble_pairs = (
        F.shiftright(x, shift).bitwiseAND(15) * 16
        + F.shiftright(y, shift).bitwiseAND(15)
        for shift in _NIBBLE_SHIFTS
    )
    return F.shiftright(
        F.aggregate(F.array(*nibble_pairs), F.lit(0).cast("bigint"), apply_transition),
        2,
    )


@cache
def _build_transition_table() -> str:
    """Build a JSON lookup table from (orientation, x nibble, y nibble) to 8 index bits and the next orientation."""
    transitions = []
    for swapped, mirrored, x, y in product((0, 1), (0, 1), range(16), range(16)):
        index = 0
        for bit in (3, 2, 1, 0):
            rx, ry = (
                coord >> bit & 1 ^ mirrored for coord in ((y, x) if swapped else (x, y))
            )
            index = 4 * index + (3 * rx ^ ry)
            if not ry:
                swapped, mirrored = 1 - swapped, mirrored ^ rx
        transitions.append(4 * index + 2 * swapped + mirrored)
    return json.dumps(transitions, separators=(",", ":"))
