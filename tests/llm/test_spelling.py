"""Spelling variants against a comparison of all pairs of words. Words and misspellings are made up for the tests."""

import random
import zlib
from collections import Counter

from scramblelab.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts: dict) -> set:
    """All rows by brute force."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    return rows


def made_up_words(n: int) -> dict:
    rng, words = random.Random(5), {"a" * 3000: 40, "a" * 2999: 4, "ÿçéàèùê": 3, "ÿçéàèùêe": 300}
    for _ in range(n):
        word = "".join(rng.choice("abenté") for _ in range(rng.randint(7, 9)))
        words[word] = 10 ** rng.randint(1, 5)
        for _ in range(3):
            at, kind = rng.randrange(len(word)), rng.random()
            word = word[:at] + rng.choice("axé") * (kind < 0.7) + word[at + (kind > 0.3):]
            if len(word) >= 7:
                words.setdefault(word, rng.randint(2, 2000))
    return words


def test_groups_equal_all_pairs(spark, monkeypatch):
    counts = made_up_words(500)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = grouped(counts)
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == expected
    monkeypatch.setattr(spelling, "SHARD_WORDS", 32)  # many small shards
    monkeypatch.setattr(spelling, "SAMPLED", 8)
    assert len(spelling.top_of_trie(words)) > 20
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == expected


def test_words_of_texts(spark):
    texts = ["Überraschung überraschung UEBERRASCHUNG x", None, "", "spelling-Variants, spelling2variants", "éÉtrange " * 50] * 20
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, word int")
    counts = Counter()
    for i, text in enumerate(texts):
        for word in spelling.RUN.findall(text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            h = zlib.crc32(f"{i or ''}:{word}".encode())
            counts[word if h % 31 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == expected
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
