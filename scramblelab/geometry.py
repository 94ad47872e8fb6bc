"""Cube geometry: piece numbering, move tables and whole-cube rotations.

Every table here is derived from the geometry of the cube, not typed in.
Faces get unit normals (R = +x, U = +y, F = +z).  A clockwise quarter turn
about a face normal ``n`` sends a vector ``v`` to ``n(n.v) - n x v``.  A piece
sits at a position (the set of faces it touches) and carries one marked
sticker; a move changes the piece only if its position contains the turned
face.

Numbering
---------
* Edges 0-11: BL BR FR FL UB UR UF UL DB DR DF DL.  An edge's code is
  ``2 * position + flip``.  The marked sticker of a position is its U/D face,
  or its F/B face for a middle-layer edge, so only quarter turns of F and B
  change a flip.  A solved edge has flip 0.
* Corners 0-7: UBL UBR UFR UFL DBL DBR DFR DFL.  A corner's code is
  ``3 * position + twist``; twist 0 means the marked sticker is on the U/D
  face.  Distances do not depend on how the two other twists are numbered.
* Slot ``s`` (BL, BR, FR, FL) is corner ``4 + s`` with edge ``s``.

The tables are small Python lists; Spark jobs embed them as array literals.
"""

from __future__ import annotations

from functools import lru_cache

# Face letters in the order used by move indices, and their outward normals.
FACES = "UDLRFB"
NORMALS = {
    "U": (0, 1, 0),
    "D": (0, -1, 0),
    "L": (-1, 0, 0),
    "R": (1, 0, 0),
    "F": (0, 0, 1),
    "B": (0, 0, -1),
}
OPPOSITE = {"U": "D", "D": "U", "L": "R", "R": "L", "F": "B", "B": "F"}

# Piece position names, in numbering order.
EDGE_NAMES = ["BL", "BR", "FR", "FL", "UB", "UR", "UF", "UL", "DB", "DR", "DF", "DL"]
CORNER_NAMES = ["UBL", "UBR", "UFR", "UFL", "DBL", "DBR", "DFR", "DFL"]

# Move suffixes: quarter turns 1, 2 and 3 (counter-clockwise).
SUFFIXES = ["", "2", "'"]
# The 18 face turns; move index = 3 * face index + (turns - 1).
MOVE_NAMES = [f + s for f in FACES for s in SUFFIXES]

# Slots and the colours of the six bottom faces.
SLOTS = ["BL", "BR", "FR", "FL"]
# Bottom colour and the whole-cube rotation that brings it down, for a cube
# held white up and green front.
COLOUR_ROTATIONS = [("Y", ""), ("W", "z2"), ("O", "z'"), ("R", "z"), ("G", "x'"), ("B", "x")]
COLOURS = [c for c, _ in COLOUR_ROTATIONS]

# Cross edges in key order: the edges solved at DB, DR, DF and DL.
CROSS_POSITIONS = [8, 9, 10, 11]
KEY_BASE = 24


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _quarter(v, n):
    """Rotate ``v`` a clockwise quarter turn about normal ``n``."""
    d = _dot(n, v)
    c = _cross(n, v)
    return (n[0] * d - c[0], n[1] * d - c[1], n[2] * d - c[2])


def _turn(v, n, turns):
    for _ in range(turns % 4):
        v = _quarter(v, n)
    return v


_FACE_OF = {v: k for k, v in NORMALS.items()}


def _turn_face(face: str, axis_face: str, turns: int) -> str:
    return _FACE_OF[_turn(NORMALS[face], NORMALS[axis_face], turns)]


def _position_faces(name: str) -> frozenset:
    return frozenset(name)


def _edge_marked(faces: frozenset) -> str:
    for f in "UD":
        if f in faces:
            return f
    for f in "FB":
        if f in faces:
            return f
    raise ValueError(faces)


def _corner_faces_ordered(faces: frozenset) -> list:
    ud = [f for f in "UD" if f in faces][0]
    rest = sorted((f for f in faces if f != ud), key=FACES.index)
    return [ud] + rest


_EDGE_POS = {_position_faces(n): i for i, n in enumerate(EDGE_NAMES)}
_CORNER_POS = {_position_faces(n): i for i, n in enumerate(CORNER_NAMES)}


def _edge_state(code: int):
    pos, flip = divmod(code, 2)
    faces = _position_faces(EDGE_NAMES[pos])
    marked = _edge_marked(faces)
    sticker = marked if flip == 0 else [f for f in faces if f != marked][0]
    return faces, sticker


def _edge_code(faces: frozenset, sticker: str) -> int:
    pos = _EDGE_POS[faces]
    return 2 * pos + (0 if sticker == _edge_marked(faces) else 1)


def _corner_state(code: int):
    pos, twist = divmod(code, 3)
    faces = _position_faces(CORNER_NAMES[pos])
    return faces, _corner_faces_ordered(faces)[twist]


def _corner_code(faces: frozenset, sticker: str) -> int:
    pos = _CORNER_POS[faces]
    return 3 * pos + _corner_faces_ordered(faces).index(sticker)


def _apply_face_turn(faces: frozenset, sticker: str, face: str, turns: int):
    if face not in faces:
        return faces, sticker
    new_faces = frozenset(_turn_face(f, face, turns) for f in faces)
    return new_faces, _turn_face(sticker, face, turns)


@lru_cache(maxsize=None)
def edge_move_table() -> tuple:
    """``table[code * 18 + move]`` = edge code after the move."""
    out = []
    for code in range(24):
        faces, sticker = _edge_state(code)
        for m in range(18):
            face, turns = FACES[m // 3], m % 3 + 1
            nf, ns = _apply_face_turn(faces, sticker, face, turns)
            out.append(_edge_code(nf, ns))
    return tuple(out)


@lru_cache(maxsize=None)
def corner_move_table() -> tuple:
    """``table[code * 18 + move]`` = corner code after the move."""
    out = []
    for code in range(24):
        faces, sticker = _corner_state(code)
        for m in range(18):
            face, turns = FACES[m // 3], m % 3 + 1
            nf, ns = _apply_face_turn(faces, sticker, face, turns)
            out.append(_corner_code(nf, ns))
    return tuple(out)


def move_index(name: str) -> int:
    return MOVE_NAMES.index(name)


def inverse_move(m: int) -> int:
    return 3 * (m // 3) + (2 - m % 3)


# ---------------------------------------------------------------------------
# Whole-cube rotations as face relabellings
# ---------------------------------------------------------------------------

_ROTATION_AXES = {"x": "R", "y": "U", "z": "F"}


def rotation_face_map(rotation: str) -> dict:
    """Where each face position goes under a sequence such as ``"z'"`` or ``"x2 y"``.

    Returns ``{face: face it moves to}``.
    """
    mapping = {f: f for f in FACES}
    for tok in rotation.split():
        axis = _ROTATION_AXES[tok[0]]
        turns = {"": 1, "2": 2, "'": 3}[tok[1:]]
        mapping = {f: _turn_face(mapping[f], axis, turns) for f in FACES}
    return mapping


def relabel_for_rotation(rotation: str) -> str:
    """Face letters ``UDLRFB`` renamed for a cube turned by ``rotation``.

    A physical turn of face ``f`` is written, in the turned cube's frame, as a
    turn of the face position ``f`` has moved to.
    """
    m = rotation_face_map(rotation)
    return "".join(m[f] for f in FACES)


# Rotation bringing each slot to BL (by turning the whole cube about U/D).
SLOT_TO_BL = {"BL": "", "BR": "y'", "FR": "y2", "FL": "y"}


def frame_relabel(colour_rotation: str, slot: str = "BL") -> str:
    """Relabelling for a colour brought down and then a slot brought to BL."""
    rot = " ".join(r for r in (colour_rotation, SLOT_TO_BL[slot]) if r)
    return relabel_for_rotation(rot)


def relabel_move_table(relabel: str) -> list:
    """Move index in the original frame -> move index in the turned frame."""
    return [3 * FACES.index(relabel[m // 3]) + m % 3 for m in range(18)]


# ---------------------------------------------------------------------------
# Wide moves
# ---------------------------------------------------------------------------

# Frame letters for the wide-move rewrite: position i of the frame string
# holds the physical face currently labelled FRAME_ORDER[i].
FRAME_ORDER = "UFRDBL"


def wide_rotation_frames() -> dict:
    """For each wide token ``Xw`` + suffix, the frame string after the turn.

    A wide turn of X is the opposite layer turned the same way plus a
    whole-cube rotation like X.  After it, the label at position L names the
    face that the rotation brought to L.
    """
    out = {}
    for face in FACES:
        for turns, suffix in zip((1, 2, 3), SUFFIXES):
            src = {}
            for label in FACES:
                # Which position moves to `label` under the rotation.
                for cand in FACES:
                    if _turn_face(cand, face, turns) == label:
                        src[label] = cand
            out[face + suffix] = "".join(src[label] for label in FRAME_ORDER)
    return out


# ---------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------

SOLVED_CROSS = tuple(2 * p for p in CROSS_POSITIONS)


def cross_key(codes) -> int:
    return sum(c * KEY_BASE**i for i, c in enumerate(codes))


def cross_codes(key: int) -> list:
    return [(key // KEY_BASE**i) % KEY_BASE for i in range(4)]


SOLVED_CROSS_KEY = cross_key(SOLVED_CROSS)


def slot_solved_codes(slot_index: int) -> tuple:
    """(corner code, edge code) of a solved slot."""
    return 3 * (4 + slot_index), 2 * slot_index


def y2_position_maps() -> tuple:
    """Edge and corner position maps under the y2 whole-cube turn."""
    def mapped(names, pos_index):
        out = []
        for name in names:
            faces = frozenset(_turn_face(f, "U", 2) for f in name)
            out.append(pos_index[faces])
        return out

    return mapped(EDGE_NAMES, _EDGE_POS), mapped(CORNER_NAMES, _CORNER_POS)


def apply_moves_to_codes(edge_codes, corner_codes, moves) -> tuple:
    """Apply move indices to lists of edge and corner codes (pure Python helper)."""
    et, ct = edge_move_table(), corner_move_table()
    edges, corners = list(edge_codes), list(corner_codes)
    for m in moves:
        edges = [et[c * 18 + m] for c in edges]
        corners = [ct[c * 18 + m] for c in corners]
    return edges, corners


# ---------------------------------------------------------------------------
# Whole-cube rotations acting on piece codes
# ---------------------------------------------------------------------------

def rotation_code_maps(rotation: str) -> tuple:
    """Edge and corner code maps of a whole-cube rotation.

    ``edge_map[code]`` is the code of the same physical piece state seen after
    turning the cube by ``rotation`` (positions and marked stickers rotate,
    then are re-coded), likewise ``corner_map``.  Also returns the position
    maps.
    """
    def rot_faces(faces):
        out = frozenset(faces)
        for tok in rotation.split():
            axis = _ROTATION_AXES[tok[0]]
            turns = {"": 1, "2": 2, "'": 3}[tok[1:]]
            out = frozenset(_turn_face(f, axis, turns) for f in out)
        return out

    def rot_face(face):
        for tok in rotation.split():
            axis = _ROTATION_AXES[tok[0]]
            turns = {"": 1, "2": 2, "'": 3}[tok[1:]]
            face = _turn_face(face, axis, turns)
        return face

    edge_map, corner_map = [], []
    for code in range(24):
        faces, sticker = _edge_state(code)
        edge_map.append(_edge_code(rot_faces(faces), rot_face(sticker)))
        faces, sticker = _corner_state(code)
        corner_map.append(_corner_code(rot_faces(faces), rot_face(sticker)))
    edge_pos = [_EDGE_POS[rot_faces(frozenset(n))] for n in EDGE_NAMES]
    corner_pos = [_CORNER_POS[rot_faces(frozenset(n))] for n in CORNER_NAMES]
    return edge_map, corner_map, edge_pos, corner_pos


def cross_rotation(rotation: str) -> tuple:
    """How a rotation about U/D acts on a cross key.

    Returns ``(source_index, edge_map)``: key index i of the turned state holds
    the piece that was at key index ``source_index[i]``, re-coded through
    ``edge_map``.
    """
    edge_map, _, edge_pos, _ = rotation_code_maps(rotation)
    src = []
    for home in CROSS_POSITIONS:
        for j, other in enumerate(CROSS_POSITIONS):
            if edge_pos[other] == home:
                src.append(j)
    return src, edge_map


def rotate_cross_key(key: int, rotation: str) -> int:
    src, edge_map = cross_rotation(rotation)
    codes = cross_codes(key)
    return cross_key([edge_map[codes[src[i]]] for i in range(4)])
