"""Quality, toxicity, language and page text: held-out accuracy and odd rows on small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from scramblelab.llm import html, language, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, score string, y string"
ODD = [(9000, None, None, "", ""), (9001, "", "aa", "", ""), (9002, "12 34 !?", "aa", "", ""), (9003, "word " * 50000, None, "", "")]


def made_up(rng, n, ends="aeiou"):
    return [f"{rng.choice('bcdfglmn')}{rng.choice('aeiou')}{rng.choice('rstn')}{rng.choice(ends)}" for _ in range(n)]


def scores(df):
    return {r.doc_id: r[1] for r in df.collect()}


def test_quality(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(w + "$$$" * (i % 3 == 0) for w in made_up(rng, rng.randrange(20, 80))), "", "", "") for i in range(600)]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(3, 0), (None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.lit(True))
    found = scores(docs.select("doc_id", quality.quality(model, F.col("text"))))
    assert np.mean([(found[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    assert all(0 <= found[r[0]] <= 1 for r in ODD)
    empty = quality.fit(docs, labels.limit(0), F.lit(True))
    assert 0 <= empty.score([quality.features(b"any")])[0] <= 1


def test_pair_sums_equal_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.1, rng.normal(size=quality.SIZE), rng.normal(size=(quality.SIZE, 4)))
    ids, x = np.array([3, 9, 40, 7]), np.array([1, 0.5, 2, 1])
    pairs = sum(model.vectors[ids[i]] @ model.vectors[ids[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert np.isclose(model.raw([(ids, x)])[0][0], 0.1 + model.weights[ids] @ x + pairs)


def test_toxicity_sees_through_disguises(spark):
    rng = random.Random(2)
    bad = ["zorgulak", "vexhudin"]  # invented insults
    rows = [(i, " ".join(made_up(rng, 60) + [rng.choice(bad)] * (i % 4 == 0)), "", "", "") for i in range(800)]
    disguised = ["z0rgul4k", "z o r g u l a k", "zorrrrgulaaak", "v3xhud1n", "V.e.x.h.u.d.i.n"]
    rows += [(1000 + k, " ".join([*made_up(rng, 30), w, *made_up(rng, 30)]), "", "", "") for k, w in enumerate(disguised)]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.lit(True))
    found = scores(docs.select("doc_id", toxicity.toxicity(spark, model, F.col("text"))))
    assert np.mean([(found[i] >= 0.3) == (i % 4 == 0) for i in range(600, 800)]) > 0.97
    assert all(found[1000 + k] >= 0.3 for k in range(len(disguised)))
    assert all(found[r[0]] < 0.3 for r in ODD)


def test_language(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(made_up(rng, 12, "aei" if i % 2 else "ouü")), "ab"[i % 2] * 2, "", "") for i in range(400)]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    model = language.fit(docs.where("doc_id < 300 or doc_id >= 9000"))
    found = scores(docs.select("doc_id", language.language(spark, model, F.col("text"))))
    assert all(found[i].lang_pred == "ab"[i % 2] * 2 for i in range(300, 400))
    assert [found[r[0]].lang_pred for r in ODD[:3]] == ["und"] * 3 and found[9003].lang_pred in ("aa", "bb")
    assert language.identify(language.fit(docs.limit(0)), "text") == ("und", 0.0)
    text = "nata rüsü " * 30
    contexts = np.concatenate((np.flatnonzero(model.row < len(model.escape) - 1), np.arange(0, language.SIZE ** 3, 997)))
    chances = np.exp2(-model.string_bits((contexts[:, None] * language.SIZE + np.arange(language.SIZE)).ravel()).reshape(-1, language.SIZE, 2)).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-3)  # each context's chances add up
    data = text.encode()
    assert np.allclose(model.code_lengths(data), model.string_bits(language.strings(data)).sum(axis=0), rtol=1e-4)
    long = data * 1000
    assert np.allclose(model.code_lengths(long), model.string_bits(language.strings(long)).sum(axis=0, dtype=float), rtol=1e-4)


def test_small_language_beside_a_large_one(spark):
    """Made-up texts: one language has over half a million strings, all more frequent than the other's."""
    rng = random.Random(4)
    large = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=100_000)), "aa", "", "") for i in range(50)]
    docs = spark.createDataFrame([*large, (100, "žluťoučký kůň úpěl", "bb", "", "")], SCHEMA)
    model = language.fit(docs)
    assert model.langs == ["aa", "bb"]
    assert language.identify(model, "kůň úpěl")[0] == "bb" and language.identify(model, "qzx vkw jpf")[0] == "aa"


def test_page_text():
    model = html.train()
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a> <a href=y>News</a></nav>
    <div id="content"><h1>A &amp; B</h1><p>First   line,<br>with <b>bold</b> words in it. It goes on for a while, as text does.<p>Second &lt;one&gt;.
    <script>var a = "<p>no</p>";</script><ul><li>Item one is here.<li>Item two</ul></div>
    <div class="comments"><p>I like this, thanks.</p></div><div class="sidebar"><a href=z>More</a></div><footer>&copy; us</footer>"""
    assert html.main_texts(model, [page, None, "", "<", "<p>"]) == ["A & B\nFirst line, with bold words in it. It goes on for a while, as text does.\nSecond <one>.\nItem one is here.\nItem two", "", "", html.main_texts(model, ["<"])[0], ""]
    assert len(html.main_texts(model, ["<div>" * 5000 + "deep"])) == 1


def test_formulas_stay_in_the_text():
    page = """<body><div id="content"><h1>Sums</h1><p>For every number, <math><semantics><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow>
    <annotation encoding="application/x-tex">a+1</annotation></semantics></math> is larger than the number itself. It goes on for a while, as text does.</p></div>"""
    assert "For every number, a+1 is larger than" in html.main_texts(html.train(), [page])[0]


def test_deep_articles_tables_and_captions():
    model, lines = html.train(), [f"Line {i} of a made-up article, which goes on for some words." for i in range(6)]
    article = "<article><h1>A heading</h1>" + "".join(f"<p>{x}</p>" for x in lines) + "%s</article>"
    whole = "\n".join(["A heading", *lines])
    assert html.main_texts(model, ["<div>" * 450 + article % ""]) == [whole]
    table = "<table><tr><th>Year</th><th>Sales</th></tr><tr><td>1999</td><td>12</td></tr></table>"
    caption = "<figure><img src=a><figcaption>A boat on the lake.</figcaption></figure>"
    assert html.main_texts(model, [article % table, article % caption]) == [f"{whole}\nYear\nSales\n1999\n12", f"{whole}\nA boat on the lake."]


def test_very_long_disguises():
    costs = toxicity.letter_costs(np.zeros(toxicity.SIZE ** 3))
    reader = toxicity.Reader(costs)
    pieces = reader.words("a b c d e f " * 20_000 + "s t u p i d")
    assert "stupid" in pieces and sum(map(len, pieces)) < 2000  # made up: repeated letters, so few pieces differ
    assert toxicity.restore("b4d" * 30_000, costs) == "bad" * 30_000
