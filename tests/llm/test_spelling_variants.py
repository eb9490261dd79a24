"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wayline.llm import spelling_variants as sv
from wayline.llm.work import stored

RUNS = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts for w in RUNS.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return rows


def misspelt(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abeinÉé")
    return word[:at] + rng.choice(["", letter, letter + word[at]]) + word[at + 1 :]


def test_forms_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sv, "COUNTED", 50)
    rng, texts = random.Random(5), [None, "", " 1 2 ", "x" * 30_000 + " " + ("y" * 200 + " ") * 4]
    stock = ["banana", "Étage", "garden", "nation", "station", "aaaaa", "aaaaaa", "waters", "letter", "Seven"]
    for _ in range(120):  # made-up texts, a part of their words misspelt once or twice
        words = [rng.choice(stock[: rng.randrange(1, 11)]) for _ in range(60)]
        words = [misspelt(rng, w) if rng.random() < 0.3 else w for w in words]
        texts.append(" ".join(misspelt(rng, w) if rng.random() < 0.05 and len(w) > 1 else w for w in words))
    texts.append("silver " * 40 + "silvar " * 15 + "silvarr " * 5)
    docs = spark.createDataFrame([(t, "clash") for t in texts + texts[5:9]], "text string, word string")
    found = sv.spelling_variants(docs.repartition(5)).collect()
    expected = brute_force(texts + texts[5:9])
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(row.root != row.form for row in found if row.form)


def test_long_texts_count_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([("Otter otter, OTTER ottér ottér ottér",)], "text string")
    whole = set(map(tuple, sv.count_words(docs).collect()))
    monkeypatch.setattr(sv, "LONG_TEXT", 3)
    assert set(map(tuple, sv.count_words(docs).collect())) == whole == {("otter", 3), ("ottér", 3)}


def test_no_words(spark):
    docs = spark.createDataFrame([("one two", 1)], "text string, n int")
    assert sv.spelling_variants(docs).collect() == []
    assert sv.spelling_variants(docs.where(F.lit(False))).collect() == []


def test_no_join_sends_the_words_through_the_driver(spark):
    docs = spark.createDataFrame([("otter ottor " * 4,)], "text string")
    words = stored(sv.count_words(docs), "few-words")
    for joined in (sv.near_words(words), sv.spelling_variants(docs)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
