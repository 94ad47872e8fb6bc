"""Separator scan on small made-up token files, against one pass over all ids."""

import numpy as np
import pytest

from scramblelab.llm import token_counts

END = 7


def plain_lengths(ids):
    out, start = [], 0
    for i, x in enumerate(ids):
        if x == END:
            out.append((len(out), start, i - start, True))
            start = i + 1
    return out + [(len(out), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_equals_one_pass(spark, tmp_path, kind):
    rng = np.random.default_rng(3)
    for case, sizes in enumerate([[50, 1, 0, 200, 3, 90], [1], [40]]):
        ids = rng.integers(0, 12, sum(sizes)).astype(kind)
        ids[50:56] = 1  # a document that spans a whole file
        folder = tmp_path / str(case)
        folder.mkdir()
        for i, part in enumerate(np.split(ids, np.cumsum(sizes)[:-1])):
            (folder / f"part-{i:03d}.bin").write_bytes(part.tobytes())
        found = token_counts.document_lengths(spark, str(folder), END, kind).collect()
        assert sorted(map(tuple, found)) == plain_lengths(ids.tolist())


def test_blocks_join_up():
    ids = np.random.default_rng(1).integers(0, 9, 1000).astype("<u2")
    assert (token_counts.separator_places(ids.tobytes(), END, block=64) == np.flatnonzero(ids == END)).all()
