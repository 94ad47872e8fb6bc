from scramblelab import geometry as G


def test_colour_relabels_follow_the_rotations():
    got = {c: (G.relabel_for_rotation(r) if r else G.FACES) for c, r in G.COLOUR_ROTATIONS}
    assert got == {"Y": "UDLRFB", "W": "DURLFB", "O": "LRDUFB", "R": "RLUDFB", "G": "FBLRDU", "B": "BFLRUD"}


def test_slot_relabels_bring_each_slot_to_bl():
    assert [G.frame_relabel("", s) for s in G.SLOTS] == ["UDLRFB", "UDFBRL", "UDRLBF", "UDBFLR"]


def test_solved_cross_key():
    assert G.SOLVED_CROSS_KEY == 316096


def test_every_move_has_an_inverse_and_four_quarter_turns_are_identity():
    et, ct = G.edge_move_table(), G.corner_move_table()
    for m in range(18):
        inv = G.inverse_move(m)
        for code in range(24):
            assert et[et[code * 18 + m] * 18 + inv] == code
            assert ct[ct[code * 18 + m] * 18 + inv] == code
    for face in range(6):
        q = 3 * face
        for code in range(24):
            c = code
            for _ in range(4):
                c = et[c * 18 + q]
            assert c == code


def test_only_f_and_b_quarter_turns_flip_edges():
    et = G.edge_move_table()
    for m, name in enumerate(G.MOVE_NAMES):
        flips = any((et[code * 18 + m] ^ code) & 1 for code in range(0, 24, 2))
        assert flips == (name[0] in "FB" and not name.endswith("2"))


def test_y2_turn_applied_twice_is_identity():
    for key in (316096, 12345, 200000):
        if len({d // 2 for d in G.cross_codes(key)}) == 4:
            assert G.rotate_cross_key(G.rotate_cross_key(key, "y2"), "y2") == key
