"""Text expressions: whitespace stripping, move tokens and the wide-move rewrite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..geometry import FRAME_ORDER, wide_rotation_frames

# A move token: face letter, optional w (wide), optional 2 or '.
TOKEN_PATTERN = "[UDLRFB]w?[2']?"
#: Plain face turns only, with single spaces between them.
PLAIN_PATTERN = r"\A[UDLRFB][2']?+(?: [UDLRFB][2']?+)*+\z"
WHITESPACE = r"\s"


def strip(col: Column) -> Column:
    """Remove whitespace, carriage returns included, at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def move_tokens(col: Column) -> Column:
    """Non-overlapping move tokens, left to right; other characters are dropped."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def has_move(col: Column) -> Column:
    """Whether a text has a move token; every face letter begins one."""
    return col.rlike("[UDLRFB]")


def token_turns(tok: Column) -> Column:
    """Quarter turns of a token: 1 plain, 2 for ``2``, 3 for ``'``."""
    return (F.when(tok.endswith("2"), F.lit(2))
            .when(tok.endswith("'"), F.lit(3))
            .otherwise(F.lit(1)))


def translate_by(col: Column, matching: str, replace: Column) -> Column:
    """``translate`` with a replacement string taken from a column."""
    return F.call_function("translate", col, F.lit(matching), replace)


def _frame_map() -> Column:
    frames = wide_rotation_frames()
    kv = []
    for k in sorted(frames):
        kv += [F.lit(k), F.lit(frames[k])]
    return F.create_map(*kv)


def normalize_wide_moves(col: Column) -> Column:
    """Rewrite a scramble with plain face turns only.

    The rewrite folds over the tokens with a frame string: position i holds
    the face now labelled ``UFRDBL[i]``.  A plain token is renamed through the
    frame.  A wide token is written as the opposite face with the same suffix,
    renamed through the frame, and then the frame itself is turned like the
    wide face.  Tokens are joined by single spaces; null stays null.

    Up to the first wide token nothing is renamed, so the fold starts there.  Most
    scrambles are written this way already and are returned as they are.
    """
    frames = _frame_map()
    wide_at = F.regexp_instr(col, F.lit("[UDLRFB]w"))
    head = F.when(wide_at > 0, F.substring(col, F.lit(1), wide_at - 1)).otherwise(col)
    tail = F.when(wide_at > 0, F.substring(col, wide_at, F.length(col))).otherwise("")
    init = F.struct(
        F.lit(FRAME_ORDER).alias("frame"),
        move_tokens(head).alias("out"),
    )

    def step(acc, tok):
        face = F.substring(tok, 1, 1)
        wide = tok.contains("w")
        suffix = F.regexp_replace(tok, "[UDLRFBw]", "")
        base = F.when(wide, F.translate(face, "UDLRFB", "DURLBF")).otherwise(face)
        emitted = F.concat(translate_by(base, FRAME_ORDER, acc["frame"]), suffix)
        turned = translate_by(F.element_at(frames, F.concat(face, suffix)), FRAME_ORDER, acc["frame"])
        return F.struct(
            F.when(wide, turned).otherwise(acc["frame"]).alias("frame"),
            F.concat(acc["out"], F.array(emitted)).alias("out"),
        )

    rewritten = F.aggregate(move_tokens(tail), init, step, lambda acc: F.array_join(acc["out"], " "))
    return F.when(col.isNull() | col.rlike(PLAIN_PATTERN), col).otherwise(rewritten)


def leading_int(col: Column) -> Column:
    """The leading integer of a text trimmed of whitespace, else null."""
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def strict_int(col: Column, type_name: str = "int") -> Column:
    """A trimmed field read as an integer, null when empty or not an integer."""
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return digits.try_cast(type_name)
