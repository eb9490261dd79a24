"""The text operators on small rows made up for the tests, odd ones included, against brute force."""

from __future__ import annotations

import collections
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayline.llm import line_dedup, packing, quality, sentence_spans, simhash, source_mix
from wayline.llm.queries import ranks_file, word_count

DOCS = "doc_id long, text string, source string"
WORDS = "alpha beta gamma delta harbour window river stone silver garden winter morning".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.12 else "") for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: copies, edits, a very long text, empty and NULL fields, a repeated row."""
    rows = [(i, prose(i, 40 + i), f"s{i % 4}") for i in range(20)]
    rows += [(20, rows[3][1], "s1"), (21, rows[3][1].upper(), None), (22, "", "s0"), (23, None, "s0"), (24, " \n\t ", "s2")]
    rows += [(25, "one", "s2"), (26, "One  ", None), (27, prose(7, 30_000), "s3"), (28, "naïve café 東京 🙂 it's x  y\n\n z", "s3")]
    return [*rows, rows[5], (None, "text without an id", "s1")]


def test_packing_places_every_token_once(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, DOCS).withColumn("offset", F.lit("clash"))
    pieces = packing.pack_documents(docs, ranks_file(), window_sequences=2).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = collections.Counter()
    for doc_id, text, _ in odd_rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, at, token) for at, token in enumerate(ids))
    got, places = collections.Counter(), collections.defaultdict(list)
    for p in pieces:
        got.update((p.doc_id, p.start + k, int(t)) for k, t in enumerate(np.frombuffer(p.ids, "<u4")))
        places[p.sequence_id].append((p.offset, p.length))
    assert got == expected
    for sequence, runs in places.items():
        ends = 0
        for offset, length in sorted(runs):
            assert offset == ends
            ends += length
        assert ends == 2048 or sequence == max(places)


def test_every_window_holds_the_target_shares():
    totals, weights = {"a": 9000, "b": 3000, None: 4000}, {"a": 2, "b": 1, None: 1}
    phases = packing.schedule(totals, weights)
    owner = np.full(16000, -1)
    for number, (queue, size) in enumerate(totals.items()):
        for start in range(0, size, 777):
            for _, n, to in packing.place(phases[queue], start, min(777, size - start), 1000, 100):
                assert (owner[to : to + n] == -1).all()
                owner[to : to + n] = number
    assert (owner >= 0).all()
    for at in range(0, 12000, 1000):  # until the smallest queue runs dry
        shares = np.bincount(owner[at : at + 1000], minlength=3)
        assert np.abs(shares - [500, 250, 250]).max() <= 1


def test_fingerprints_and_groups_match_brute_force(spark, odd_rows):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 4)]
    chain = [base[0] ^ ((1 << (2 * k)) - 1) for k in range(1, 20)]
    values = near + chain
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    prints = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(prints).collect()}
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            root[i] = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 2)
    assert [got[i] for i in range(len(values))] == root

    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    docs = spark.createDataFrame(odd_rows, DOCS)
    for r in docs.select("text", simhash.fingerprint(F.col("text")).alias("p")).collect():
        assert r.p % (1 << 64) == slow(r.text)


def test_covering_masks_miss_no_pair_within_the_radius():
    masks = simhash.covering_masks(2)
    for i in range(64):
        for j in range(i):
            assert any(not (m >> i & 1 or m >> j & 1) for m in masks)


def test_one_document_of_each_group_stays(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, DOCS).withColumn("component_id", F.lit("clash"))
    kept = [r.doc_id for r in simhash.keep_one_per_group(docs).collect()]
    assert len(kept) == len(set(kept))
    assert {0, 3, 5, 22, 25} <= set(kept) and not {20, 21, 23, 24, 26} & set(kept)
    assert simhash.keep_one_per_group(spark.createDataFrame([], DOCS)).count() == 0


def test_unlike_documents_stay_whatever_their_ids(spark):
    rows = [(None, prose(31, 80), "s"), (None, prose(32, 80), "s"), (None, prose(32, 80), "s"), (7, prose(33, 80), "s"), (7, prose(34, 80), "s")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.text for r in kept) == sorted(prose(n, 80) for n in (31, 32, 33, 34))


def test_mixture_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)] + [(9000, None, "z")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("target", F.lit("clash"))
    mix = lambda: source_mix.mix_sources(docs, word_count(), F.array("source")).collect()
    found, again = mix(), mix()
    taken = lambda rows: {r.doc_id: r.readings for r in rows}
    assert taken(found) == taken(again) and len(found) == len(rows)
    words, targets = collections.Counter(), {}
    for r in found:
        assert 0 <= r.readings <= 3
        words[r.source] += r.size * r.readings
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(words[s] - t) <= 30 for s, t in targets.items())
    assert source_mix.mix_sources(spark.createDataFrame([], DOCS), word_count(), F.array("source")).count() == 0


def test_targets_match_repeated_sharing():
    rng = random.Random(8)
    for _ in range(300):
        sizes, weights = zip(*[(rng.choice([0, 1, 5, 60, 900]), rng.choice([0, 1, 2, 3])) for _ in range(rng.randrange(1, 9))])
        expected, left, free = [0.0] * len(sizes), float(sum(sizes)), [i for i, w in enumerate(weights) if w]
        while free:
            total = sum(weights[i] for i in free)
            full = [i for i in free if left * weights[i] / total > 3 * sizes[i]]
            for i in full or free:
                expected[i] = 3.0 * sizes[i] if full else left * weights[i] / total
            left, free = left - sum(expected[i] for i in full), [i for i in free if i not in full] if full else []
        assert source_mix.share_out(sizes, weights, 3) == pytest.approx(expected)


def test_groups_of_sources_are_routed_alone():
    patterns = [([0], 50), ([0, 1], 100), ([2], 80), ([3], 10), ([3, 4], 20), ([4], 5)]
    quotas = [90, 40, 300, 40, 30]
    assert source_mix.plan_tokens(patterns, quotas, 3) == source_mix.route(patterns, quotas, 3)
    began, many = time.process_time(), 100_000
    targets = source_mix.share_out([i % 97 for i in range(many)], [1 + i % 3 for i in range(many)], 3)
    taken = source_mix.plan_tokens([([i], i % 97) for i in range(many)], [round(t) for t in targets], 3)
    assert sum(taken) == pytest.approx(sum(targets), rel=0.01) and time.process_time() - began < 5


def test_flow_repeats_only_where_it_must():
    # The first pattern serves both sources, the second only source 0.
    assert source_mix.route([([0, 1], 100), ([0], 100)], [100, 100], 3) == [100, 100]
    assert source_mix.route([([0], 100), ([1], 50)], [60, 140], 3) == [60, 140]
    assert source_mix.share_out([100, 10], [1, 1], 3) == [80, 30]


def test_shared_lines_go_from_all_but_the_first_document(spark):
    line, rare = "This footer line stands on every site.", "This line stands on four sites only."
    rows = [(i, f"Own text {i}\n {line}\nok" + (f"\n{rare}" if i < 4 else ""), f"s{i}") for i in range(8)]
    rows += [(50, None, "s1"), (51, "", None), (None, line, "s9"), rows[2]]
    docs = spark.createDataFrame(rows, DOCS).withColumn("line", F.lit("clash"))
    found = line_dedup.drop_boilerplate_lines(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id in range(1, 8):
            assert r.text == f"Own text {r.doc_id}" + (f"\n{rare}" if r.doc_id < 4 else "") and r.n_dropped_lines == 2
    by_id = {r.doc_id: r.text for r in found}
    assert by_id[0] == rows[0][1] and by_id[50] is None and by_id[51] == "" and by_id[None] == ""
    assert line_dedup.drop_boilerplate_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_short_shared_lines_go_and_blank_lines_stay(spark):
    docs = spark.createDataFrame([(i, f"Menu\n\nOwn text {i}\n \n", f"s{i}") for i in range(6)], DOCS)
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(docs).collect()}
    assert found[0].text == "Menu\n\nOwn text 0\n \n"
    assert all((found[i].text, found[i].n_dropped_lines) == (f"\nOwn text {i}\n \n", 1) for i in range(1, 6))


def test_repeated_passages_stay_once(spark, odd_rows):
    passage = " ".join(f"Sentence {n} of the passage says something of its own." for n in range(6))
    rows = [(i, f"{prose(100 + i, 60)} and then {passage} {prose(200 + i, 60)}", "s") for i in range(5)]
    rows += [(60, None, "s"), (61, "", "s"), (62, "short. text.", "s"), (63, "short. text.", "s"), (64, "." * 50_000, "s")]
    found = {r.doc_id: r for r in sentence_spans.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0].text == rows[0][1]
    for i in range(1, 5):
        assert "Sentence 3" not in found[i].text and prose(200 + i, 60)[-60:] in found[i].text
    assert all(found[r[0]].text == r[1] for r in rows[5:])
    assert all("".join(sentence_spans.sentences(t or "")) == (t or "") for _, t, _ in odd_rows)
    assert sentence_spans.drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages_go_up_to_their_last_sentence(spark):
    lengths = (16, 13, 2, 2, 5)  # the last three have too few words for a run of their own
    passage = " ".join(" ".join(f"w{n}x{k}" for k in range(words)) + "." for n, words in enumerate(lengths))
    after = " And this text goes on. It does so in words of its own."
    rows = [(0, passage, "s"), (1, passage, "s"), (2, passage + after, "s")]
    found = {r.doc_id: r for r in sentence_spans.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i].text for i in range(3)] == [passage, "", after.lstrip()]
    parts = len(sentence_spans.sentences(passage))
    assert [found[i].n_removed for i in range(3)] == [0, parts, parts]


def test_passages_without_punctuation_go_too(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    rows = [(0, words("a", 300), "s"), (1, words("a", 300), "s"), (2, f"{words('b', 50)} {words('a', 300)} {words('c', 50)}", "s")]
    rows += [(3, words("d", 15), "s"), (4, words("d", 15), "s"), (5, "la " * 400, "s"), (6, "la " * 400, "s")]
    rows += [(7, "\nThis text starts with an empty line. It stands here only once, so all of it stays.", "s")]
    found = {r.doc_id: r.text for r in sentence_spans.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i] == rows[i][1] for i in (0, 3, 7)) and found[1] == found[4] == found[6] == ""
    left = found[2].split()
    assert {*words("b", 50).split(), *words("c", 50).split()} <= set(left) and len(left) < 100 + 40
    assert 15 <= len(found[5].split()) < 40


def test_quality_measures_match_brute_force(spark, odd_rows):
    rows = [*odd_rows, (70, "same line here\n" * 9 + "#tag <b>", "s"), (71, " ".join(WORDS * 4), "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit("clash"))
    found = {(r.doc_id): r for r in quality.score_quality(docs).collect()}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.n_spelled == sum(any(c.isalpha() for c in w) for w in words)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality.score_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_votes_of_unreliable_rules_count_less():
    rng = random.Random(4)
    votes = collections.Counter()
    for _ in range(5000):
        truth = 1 if rng.random() < 0.7 else -1
        votes[tuple(truth if rng.random() < right else -truth for right in (0.95, 0.9, 0.85, 0.5))] += 1
    model = quality.fit_votes([(list(v), n) for v, n in votes.items()])
    assert model.prior == pytest.approx(0.7, abs=0.05)
    assert model.log_odds([1, 1, 1, -1]) > 0 > model.log_odds([-1, -1, -1, 1])
    assert model.weights[3][1] < 0.2 < 1 < model.weights[0][1]


@pytest.mark.parametrize("patterns, kept", [
    ([([1] * 9, 100)], [True]), ([([0] * 9, 100)], [True]), ([([-1] * 9, 5)], [False]),
    ([([1] * 9, 1000), ([-1] + [0] * 8, 100), ([-1] * 9, 40)], [True, None, False]),
])
def test_tables_of_like_documents_get_a_verdict_of_any_size(patterns, kept):
    models = [quality.fit_votes([(v, n * times) for v, n in patterns]) for times in (1, 10**4, 10**8)]
    for model in models:
        assert model.prior == pytest.approx(models[0].prior)
        assert all(k is None or (model.log_odds(v) >= 0) == k for (v, _), k in zip(patterns, kept))


def test_votes_reject_symbol_junk_and_keep_prose(spark):
    rows = [(i, prose(300 + i, 120), "s") for i in range(60)]
    rows += [(100 + i, prose(400 + i, 120).replace(" ", "*** $$ "), "s") for i in range(6)]
    rows += [(200 + i, prose(500 + i, 120).replace(" ", " | "), "s") for i in range(6)]
    rows += [(i, f"One line twice.\n{prose(600 + i, 90)}\nOne line twice.", "s") for i in (80, 81)]
    found = quality.score_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.kept == (r.doc_id < 100) for r in found)
