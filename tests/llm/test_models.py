"""Trained text operators, embeddings and page texts: held-out accuracy, brute force, slopes."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayline.llm import embedding_dedup, html_text, language_id, queries, toxicity


def test_slopes_match_finite_differences():
    rng = np.random.default_rng(0)
    width, weights = 3, {}
    for side in ("ahead", "back"):
        for part, shape in (("read", (9, 256)), ("gates", (6, 3)), ("carry", (3, 3))):
            weights[side, part] = rng.normal(0, 0.5, shape)
    weights["out"], weights["bias"] = rng.normal(0, 0.5, (2, 2 * width)), np.zeros((2, 1))
    text, target = rng.integers(1, 5, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss() -> float:
        layers = [language_id.Direction(*(weights[s, p] for p in ("read", "gates", "carry"))) for s in ("ahead", "back")]
        states = [np.zeros((6, width, 4)) for _ in layers]
        for layer, kept, order in zip(layers, states, (range(6), range(5, -1, -1)), strict=True):
            state = np.zeros((width, 4))
            for t in order:
                state = kept[t] = layer.step(text[t], state)[2]
        odds = weights["out"] @ np.concatenate(states, axis=1) + weights["bias"]
        return float(np.mean(np.log(np.exp(odds).sum(axis=1)) - odds[:, target, np.arange(4)]))

    slopes = language_id.gradient(weights, text, target)
    for name, at in ((("ahead", "gates"), (1, 2)), (("back", "carry"), (0, 1)), (("back", "read"), (4, 2)), ("out", (1, 4))):
        weights[name][at] += 1e-4
        up = loss()
        weights[name][at] -= 2e-4
        assert slopes[name][at] == pytest.approx((up - loss()) / 2e-4, abs=1e-4)
        weights[name][at] += 1e-4


def test_languages_of_held_out_documents(spark, small_dir):
    found = queries.document_languages(spark, small_dir).join(queries.read_table(spark, small_dir, "documents"), "doc_id")
    held = found.where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) >= 0.95


def test_odd_texts_have_a_defined_language(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 + 3 = 15!", None), (4, "the rain and the wind", "en"), (5, "der Regen und der Wind " * 9000, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs, steps=5)
    found = {r.doc_id: r.f for r in docs.select("doc_id", language_id.language_of(F.col("text"), model).alias("f")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= f.score <= 1 for f in found.values()) and found[5].lang_pred in ("en", "de")
    assert language_id.fit_language_model(docs.limit(0)) is None
    unread = docs.orderBy("doc_id").select(language_id.language_of(F.col("text"), None)["lang_pred"]).collect()
    assert [r[0] for r in unread] == ["und"] * 3 + [None] * 2


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = queries.read_table(spark, folder, "labels")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) >= 0.7
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) <= 0.03


def test_toxicity_without_examples_is_the_base_rate(spark):
    docs = spark.createDataFrame([(1, "calm words", 9.0), (2, None, 9.0), (3, "", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert [r.score for r in model.score(docs).collect()] == [0.0] * 3


def test_long_texts_take_time_in_proportion():
    lexicon, began = toxicity.Lexicon(frozenset(["scum"]), frozenset()), time.process_time()
    for text in ("a" + "1" * 100_000, "a-" * 50_000, "you scum " * 500_000):
        assert len(toxicity.text_features(text, lexicon)) == len(toxicity.FEATURES)
    assert time.process_time() - began < 30


def test_closest_matches_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (sorted(rng.integers(0, 60, rng.integers(0, 6)).tolist()) for _ in range(2))
        assert toxicity.closest(a, b) == min((abs(x - y) for x in a for y in b), default=99)


def test_the_same_rows_give_the_same_scores(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scores = []
    for parts in (3, 7):
        model = toxicity.fit_toxicity(docs.unionByName(docs.limit(50)).repartition(parts), labels.repartition(parts))
        scores.append({r.doc_id: r.score for r in model.score(docs.select("doc_id", "text")).collect()})
    assert scores[0] == scores[1]


def test_features_see_through_disguise():
    words = toxicity.Lexicon(toxicity.INSULTS, frozenset())
    at = toxicity.FEATURES.index("disguised_hits")
    # An insult in a made-up spelling, for the test.
    assert toxicity.text_features("You are an 1d10t, friend.", words)[at] == 1
    assert toxicity.text_features("You are a friend.", words)[at] == 0


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)  # so that buckets are split
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    values = np.concatenate([centres, centres + rng.normal(size=centres.shape) * 0.2, centres[:1] + rng.normal(size=(150, 16)) * 0.12, centres[:9] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n_links", F.lit("clash"))
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(vectors, recall=0.99999).collect()}
    units = values / np.linalg.norm(values, axis=1)[:, None]
    near = units @ units.T >= 0.95
    root = np.arange(len(values))
    for _ in range(50):
        root = np.array([root[row].min() for row in near])
    assert [found[i].n_links for i in range(len(values))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(values))] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 905))
    assert found[906].component_id == 905 and found[906].n_links == 1
    assert embedding_dedup.embedding_groups(vectors.limit(0)).count() == 0


# A made-up page with everything around an article that should go.
PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><a href=/>Home</a> Site name</header>
<div id="cookie-notice">We use cookies to do more things than you would ever like to know about.</div><main><article>
<header><h1>Big &amp; title</h1></header><p>First part with <a href=x>a link</a> and
 more&nbsp;text.</p><div class="ad">Buy now all the things that we sell at low cost</div><script>var t="</p>";</script><p>Short.</p>
<form>Your mail <input></form></article><section id="comments"><article class=comment><p>A reader wrote this long comment
about the article.</p></article></section></main><aside><p>Something else entirely for all people to read</p></aside><footer>(c)</footer></body></html>"""


def test_page_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p" + "<a '" * 30_000)], "page_id long, html string")
    found = {r.page_id: r.t for r in pages.select("page_id", html_text.main_text(F.col("html")).alias("t")).collect()}
    assert found == {1: "Big & title\n\nFirst part with a link and more text.\n\nShort.", 2: "", 3: "", 4: ""}


LONG = "<p>" + "The river ran past the old stone harbour and the town. " * 12 + "</p>"
STORY = f"<h1>Big title here</h1>{LONG}<p>Short one.</p><ul><li>first item<li>second</ul><p><a href=x>A linked line</a></p>{LONG}"
AROUND = "<nav><a href=1>Home</a> <a href=2>News</a></nav>{}<footer>Made by someone</footer>"


# Made-up pages whose names, forms or missing tags say nothing about where the article is.
@pytest.mark.parametrize("page", [
    '<body><div class="content no-sidebar">{}</div>', '<body><div class="post share-enabled">{}</div>',
    '<body><article class="post comments-open">{}</article>', '<body><div class="promo">{}</div>',
    "<head><title>T</title></head><body><form id=page action=x><div>{}</div></form>",
    "<!doctype html><head><title>T</title><meta name=a><div>{}</div>", "<title>T</title><link rel=x>{}",
    "<body><ul><li><a href=1>Home</a><li><a href=2>News</a></ul>{}<div><a href=3>Imprint</a><br><a href=4>Terms</a></div>",
    '<body><div>{}</div><section class="comment-list">' + LONG * 9 + "</section>",
])
def test_no_name_or_form_hides_the_article(page):
    tree = html_text.train_tree(html_text.LABELLED)
    line = "The river ran past the old stone harbour and the town. " * 12
    expected = ["Big title here", line.strip(), "Short one.", "first item", "second", "A linked line", line.strip()]
    assert html_text.page_text(AROUND.format(page.format(STORY)), tree).split("\n\n") == expected


@pytest.mark.parametrize("piece", ["<div>", "<b class=ad>", "<div>x</span>", "<p>a", "<script>", "<div class='a-b'>w ", "<form>x", "<a href='"])
def test_long_pages_take_time_in_proportion(piece):
    tree, began = html_text.train_tree(html_text.LABELLED), time.process_time()
    html_text.page_text(piece * 40_000 + "end", tree)
    assert time.process_time() - began < 10


def test_tree_learns_its_table():
    tree = html_text.train_tree(html_text.LABELLED)
    assert all(html_text.decide(tree, list(row[:-1])) == row[-1] for row in html_text.LABELLED)
