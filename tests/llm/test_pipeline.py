"""The whole corpus pipeline over the small tables with a few made-up documents among them."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_copies_passages_and_items_go(spark, small_dir, tmp_path):
    docs, labels, benchmark = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("documents", "labels", "benchmark"))
    item = benchmark.orderBy(F.length("text").desc(), "item_id").first().text
    good = (docs.where("lang = 'en'").join(labels.where("quality = 1"), "doc_id").where("length(text) between 1000 and 6000")
            .orderBy("doc_id").limit(4).collect())
    rng = random.Random(2)

    def reordered(text):
        """The sentences' words in another order, so that the text resembles no other."""
        sentences = [s.split() for s in text.replace("\n", " ").split(". ") if s.strip()]
        words = [w for s in sentences for w in s]
        rng.shuffle(words)
        ends = [len(s) for s in sentences]
        return ". ".join(" ".join(words[sum(ends[:i]):sum(ends[:i + 1])]) for i in range(len(ends)))

    first, second, third, fourth = (reordered(r.text) for r in good)
    passage = " ".join(first.split()[:80])
    top = docs.agg(F.max("doc_id")).first()[0]
    texts = [first, first, f"{second}\n{item}\n{third[:200]}", f"{third}\n{passage}\n{fourth}"]
    made_up = spark.createDataFrame([(top + i, t) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    docs.unionByName(made_up, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).cache()
    tokens = {r.doc_id: (r.n, r.whole) for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole")).collect()}
    assert {d - top for d in tokens if d > top} == {1, 4}
    assert all(n == whole for n, whole in tokens.values())
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    assert tokens[top + 1][0] == len(encode(first).ids) + 1
    assert abs(tokens[top + 4][0] - len(encode(f"{third}\n\n{fourth}").ids)) < 5
    assert len(tokens) > docs.count() / 2
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
