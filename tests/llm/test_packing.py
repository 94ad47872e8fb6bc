"""Packing: every id lies once in a window, and windows are as full as an exhaustive search makes them."""

import itertools
import zlib

import numpy as np

from scramblelab.llm import packing

SCHEMA = "doc_id long, text string, rank string, sequence_id long"


def check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return [sum(n for _, n in v) for v in by_sequence.values()]


def test_ids_come_back_whole(spark):
    texts = [None, "", "One two.", "a b " * 3000, "é" * 50, "One two."]
    texts += [f"made up text {i} " * (i % 37) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = packing.pack_documents(docs).collect()
    check_layout(rows, packing.CAPACITY)
    encode = packing.encoder(packing.rank_file())
    for i, text in enumerate(texts):
        ids, at = np.array([*encode(text or ""), packing.END], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)


def test_same_ids_as_the_tokenizer_file():
    import os
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(packing.rank_file())
    for text in ("It's  3.5\n\n\tdone ", "ß<|endoftext|> 日本語  x", " \n ", "a" * 3000, "👍🏽 don't", " <|endoftext|> ", " " * 1_000_000 + "x", "a\n" + "\n" * 300_000, "a " + " " * 4990 + "b"):
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_special_tokens_as_text():
    encode = packing.encoder(packing.rank_file(), special=False)
    for gap in (" ", " " * 6000):
        assert 50256 not in encode(f"a<|endoftext|>{gap}b") and 50256 in packing.encoder(packing.rank_file())(f"a<|endoftext|>{gap}b")


def test_window_choice_is_the_best_subset():
    rng = np.random.default_rng(5)
    for _ in range(200):
        pieces = rng.integers(1, 33, 7).tolist()
        counts = {k: pieces.count(k) for k in pieces}
        chosen = packing.fill_window(counts, 32)
        assert all(n <= counts[k] for k, n in chosen.items()) and max(pieces) in chosen
        rest = sorted(pieces)[:-1]
        sums = {max(pieces) + sum(s) for n in range(7) for s in itertools.combinations(rest, n)}
        least = min(packing.padding(s, 32) for s in sums if s <= 32)
        assert packing.padding(sum(k * n for k, n in chosen.items()), 32) == least


def test_little_padding_and_empty_table(spark):
    rng = np.random.default_rng(2)
    pieces = spark.createDataFrame([(i, 0, int(n), 0, int(n)) for i, n in enumerate(rng.integers(1, 2049, 3000))],
                                   "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    fills = check_layout(packing.pack(pieces).collect(), 2048)
    assert sum(packing.padding(f, 2048) for f in fills) < 0.01 * sum(fills)
    assert packing.pack(pieces.limit(0)).count() == 0
