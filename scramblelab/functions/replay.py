"""Scrambles replayed many at a time, as Arrow functions on their plain-turn text.

The twenty pieces are followed once a scramble, in the frame it is written in.  How they look
with another colour at the bottom, or another slot at BL, is a lookup of their codes.

``codes`` has one row a piece (edges by home position 0-11, then corners) and one column a
scramble.  Corner codes follow the 24 edge codes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..geometry import (
    COLOUR_ROTATIONS, CROSS_POSITIONS, FACES, KEY_BASE, SLOT_TO_BL, SLOTS, corner_move_table, edge_move_table, relabel_for_rotation,
    relabel_move_table, rotation_code_maps,
)

N_EDGES = 12
SOLVED = np.array([2 * p for p in range(N_EDGES)] + [24 + 3 * p for p in range(8)], np.uint8)
#: ``TURNED[move, code]`` is the code after the move.
TURNED = np.hstack([np.reshape(edge_move_table(), (24, 18)).T, 24 + np.reshape(corner_move_table(), (24, 18)).T]).astype(np.uint8)

_FACE = np.full(256, 255, np.uint8)
_FACE[list(FACES.encode())] = range(6)
_TURNS = np.zeros(256, np.uint8)
_TURNS[list(b"2'")] = 1, 2


def replayed(texts: pa.Array) -> np.ndarray:
    """Codes of all pieces after each scramble; a null text is the solved cube."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    at = np.flatnonzero(_FACE[data] < 6)
    moves = 3 * _FACE[data[at]] + _TURNS[data[at + 1]]
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    counts = np.bincount(np.searchsorted(ends, at, "right"), minlength=len(parts))
    first = np.cumsum(counts) - counts
    codes = np.repeat(SOLVED[:, None], len(parts), axis=1)
    for k in range(counts.max(initial=0)):
        live = np.flatnonzero(counts > k)
        codes[:, live] = TURNED[moves[first[live] + k], codes[:, live]]
    return codes


@lru_cache(maxsize=None)
def turned_view(rotation: str) -> list:
    """For each home in a cube turned by ``rotation``: the piece that belongs there, and its codes as seen there.

    A piece is led through all its codes in both frames at once, by the same turns.
    """
    relabel = relabel_move_table(relabel_for_rotation(rotation))
    _, _, edges, corners = rotation_code_maps(rotation)
    out = [None] * len(SOLVED)
    for piece, home in enumerate([*edges, *(N_EDGES + c for c in corners)]):
        seen, todo = {int(SOLVED[piece]): int(SOLVED[home])}, [int(SOLVED[piece])]
        while todo:
            code = todo.pop()
            for m in range(18):
                after = int(TURNED[m, code])
                if after not in seen:
                    seen[after] = int(TURNED[relabel[m], seen[code]])
                    todo.append(after)
        table = np.zeros(48, np.int32)
        table[list(seen)] = list(seen.values())
        out[home] = piece, table
    return out


def seen_codes(codes: np.ndarray, rotation: str, homes: list) -> list:
    """Codes of the pieces that belong to ``homes`` once the cube is turned."""
    view = turned_view(rotation)
    return [view[h][1][codes[view[h][0]]] for h in homes]


def mixed_radix(digits: list, base: int) -> np.ndarray:
    return sum(d * base ** i for i, d in enumerate(digits))


def cross_keys(codes: np.ndarray) -> list:
    """The cross key with each colour at the bottom."""
    return [mixed_radix(seen_codes(codes, turn, CROSS_POSITIONS), KEY_BASE) for _, turn in COLOUR_ROTATIONS]


def slot_cases(codes: np.ndarray, apart: int = 0) -> list:
    """Cross key, corner code and edge code for every colour and slot, with the slot turned to BL.

    The corner belongs ``apart`` slots further than the edge, in the order of ``SLOTS``.
    """
    out = []
    for _, turn in COLOUR_ROTATIONS:
        for slot in SLOTS:
            *cross, corner, edge = seen_codes(codes, f"{turn} {SLOT_TO_BL[slot]}", [*CROSS_POSITIONS, N_EDGES + 4 + apart, 0])
            out.append((mixed_radix(cross, KEY_BASE), corner - 24, edge))
    return out


def flip_cases(codes: np.ndarray) -> list:
    """Placement key of the cross edges and number of all edges' flips, with each colour at the bottom."""
    out = []
    for _, turn in COLOUR_ROTATIONS:
        edges = seen_codes(codes, turn, range(N_EDGES))
        flips = sum((e & 1) << (e >> 1) for e in edges)
        out.append((mixed_radix([edges[p] >> 1 for p in CROSS_POSITIONS], N_EDGES), flips % (1 << N_EDGES - 1)))
    return out


def lists(columns: list) -> pa.Array:
    """One list a scramble, of its values in ``columns``."""
    values = np.column_stack(columns)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(columns)), pa.array(values.ravel()))


def cross_states(text: Column) -> Column:
    """The cross keys of the six colours, in the order of ``COLOURS``."""
    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        return lists([k.astype(np.int64) for k in cross_keys(replayed(texts))])
    return keys(text)


def cube_states(text: Column) -> Column:
    """The codes of all twenty pieces as bytes: equal for equal cube states only."""
    @F.arrow_udf("binary")
    def states(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in replayed(texts).T], pa.binary())
    return states(text)
