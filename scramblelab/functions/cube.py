"""Expressions on cross keys: their digits, and the key after a move.

The 24 x 18 move table is embedded as an array literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..geometry import KEY_BASE, edge_move_table


def int_array(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def edge_lut() -> Column:
    return int_array(edge_move_table())


def key_code(key: Column, i: int) -> Column:
    """The i-th base-24 digit of a key."""
    return F.pmod(F.floor(key / F.lit(float(KEY_BASE ** i))), F.lit(KEY_BASE)).cast("int")


def apply_move_to_key(key: Column, move, n: int = 4) -> Column:
    """Key of the edge set after one move (all ``n`` digits are edge codes).

    ``move`` is a move index, as an int or a column.
    """
    lut = edge_lut()
    m = F.lit(move) if isinstance(move, int) else move
    total = F.lit(0).cast("long")
    for i in range(n):
        code = key_code(key, i)
        total = total + F.element_at(lut, code * 18 + m + 1).cast("long") * F.lit(KEY_BASE ** i)
    return total


def all_moves() -> Column:
    """The 18 move indices, to ``explode`` a row into one row per face turn."""
    return F.sequence(F.lit(0), F.lit(17))
