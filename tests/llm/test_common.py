"""Shared helpers on small made-up values."""

from pyspark.sql import functions as F

from scramblelab.llm.common import likely_in, shingle_hashes, word_hashes


def test_filter_keeps_every_member_and_few_others(spark):
    test = likely_in(spark.range(0, 60000, 3), "id")
    left = [r.id for r in spark.range(60000).where(test(F.col("id"))).collect()]
    assert set(range(0, 60000, 3)) <= set(left) and len(left) < 20200


def test_word_hashes_follow_the_words():
    a, starts, ends = word_hashes(b"  one two\tone\n three")
    assert len(a) == 4 and a[0] == a[2] and len(set(a.tolist())) == 3
    assert [b"  one two\tone\n three"[s:e] for s, e in zip(starts, ends)] == [b"one", b"two", b"one", b"three"]
    assert len(word_hashes(b"")[0]) == 0 and len(shingle_hashes(a, 5)) == 0 and len(shingle_hashes(a, 2)) == 3
