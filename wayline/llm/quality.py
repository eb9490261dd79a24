"""Document quality by weak supervision, in DataFrame expressions only.

Nine rules look at a text and vote good (1), bad (-1) or abstain (0). No rule
is trusted as it stands: expectation-maximisation over the votes of all
documents estimates how often each rule is right on good and on bad documents,
and a document is judged by the posterior probability
that it is good. Votes are counted by pattern first, so the estimate sees every
document and still works on at most 3^9 rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.work import SPACES, stored

WINDOW_WORDS = 8


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules read; columns of these names are replaced.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words (words covered by 8-word windows that occur twice or more in
    the text), n_spelled (words with a letter), n_letters, n_caps, n_stops
    (sentence marks) and n_lines. A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumn("_squeezed", F.regexp_replace(text, SPACES, " ")).withColumn("_lines", lines)
    words = F.filter(F.split("_squeezed", " "), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    df = (
        df.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace("_squeezed", " ", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace("_squeezed", r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_spelled", F.regexp_count("_squeezed", F.lit(r"\p{L}[^ ]*+")).cast("long"))
        .withColumn("n_letters", F.length(F.regexp_replace("_squeezed", r"[^\p{L}]+", "")).cast("long"))
        .withColumn("n_caps", F.length(F.regexp_replace("_squeezed", r"[^\p{Lu}]+", "")).cast("long"))
        .withColumn("n_stops", F.length(F.regexp_replace("_squeezed", r"[^.!?]+", "")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW_WORDS)])
    starts = F.when(F.col("n_words") >= WINDOW_WORDS, F.sequence(F.lit(0), F.size("_words") - WINDOW_WORDS))
    df = df.withColumn("_windows", F.coalesce(F.transform(starts, window), F.array().cast("array<bigint>")))
    df = df.withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("_sorted", F.when(F.col("_repeats"), F.array_sort(placed)))
    twin = lambda x, j: F.get("_sorted", j)["h"].eqNullSafe(x["h"])
    repeated = F.filter("_sorted", lambda x, j: twin(x, j - 1) | twin(x, j + 1))
    df = df.withColumn("_at", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform(
        "_at", lambda x, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_at", j + 1) - x, F.lit(WINDOW_WORDS)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda acc, x: acc + x)
    df = df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
    return df.drop("_squeezed", "_lines", "_words", "_windows", "_repeats", "_sorted", "_at")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote over the columns of ``text_measures``: 1 good, -1 bad, 0 abstains."""
    words, letters = F.col("n_words"), F.col("n_letters")
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    enough = words >= 20
    return {
        "length": _vote(words >= 50, words < 20),
        "word_length": _vote(enough & share("word_chars", "n_words").between(3, 10), ~share("word_chars", "n_words").between(2, 14)),
        "symbols": _vote(enough & (share("n_symbols", "n_words") < 0.02), share("n_symbols", "n_words") > 0.1),
        "repeated_lines": _vote(share("n_dup_lines", "n_lines").between(0, 0) & (F.col("n_lines") >= 4), (F.col("n_dup_lines") >= 2) & (share("n_dup_lines", "n_lines") > 0.3)),
        "repeated_words": _vote((words >= 50) & (share("n_repeat_words", "n_words") < 0.05), share("n_repeat_words", "n_words") > 0.2),
        "letters": _vote(enough & (share("n_letters", "word_chars") > 0.85), share("n_letters", "word_chars") < 0.7),
        "spelled_words": _vote(enough & (share("n_spelled", "n_words") > 0.9), enough & (share("n_spelled", "n_words") < 0.8)),
        "capitals": _vote((letters >= 100) & (share("n_caps", "n_letters") < 0.15), (letters > 0) & (share("n_caps", "n_letters") > 0.4)),
        "sentences": _vote((F.col("n_stops") > 0) & (words / F.greatest(F.col("n_stops"), F.lit(1))).between(3, 40), enough & (words > 80 * F.col("n_stops"))),
    }


@dataclass(frozen=True)
class VoteModel:
    """Prior of a good document, and for each rule what a bad or good vote adds to the log-odds of one."""

    prior: float
    weights: list[dict[int, float]]

    def log_odds(self, votes: list[int]) -> float:
        return math.log(self.prior / (1 - self.prior)) + sum(w.get(v, 0.0) for w, v in zip(self.weights, votes, strict=True))


def fit_votes(patterns: list[tuple[list[int], int]], smoothing: float = 1e-5, tolerance: float = 1e-9) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many documents cast each.

    An abstention says nothing about a document. A rule's bad vote never counts
    in favour of one, nor its good vote against it: where the votes suggest so,
    the rule gets one rate for good and poor documents, and no weight. Documents
    start the less trusted the larger their share of bad votes.

    Only shares of documents enter, ``smoothing`` being a share too, so a table
    of any size with the same mix gets the same model. No round lowers the
    smoothed likelihood of the votes, which can't exceed zero; the fit ends when
    a round gains less than ``tolerance`` a document.
    """
    if not patterns:
        return VoteModel(0.5, [])
    votes, counts = np.array([v for v, _ in patterns], dtype=float), np.array([n for _, n in patterns], dtype=float)
    bad, good, share = (votes < 0).astype(float), (votes > 0).astype(float), counts / counts.sum()
    belief = 0.95 - 0.9 * np.sqrt(bad.sum(1) / np.maximum(1, bad.sum(1) + good.sum(1)))
    reached = -math.inf
    while True:
        prior = min(max(share @ belief, smoothing), 1 - smoothing)
        cast = [(w @ bad + smoothing, w @ good + smoothing) for w in (share * belief, share * (1 - belief))]
        rates = np.array([b / (b + g) for b, g in cast])  # of bad votes, for good and for poor documents
        same = sum(b for b, _ in cast) / sum(b + g for b, g in cast)
        rates = np.where(rates[0] <= rates[1], rates, same)
        logs, others, priors = np.log(rates), np.log(1 - rates), np.log([prior, 1 - prior])
        as_good, as_poor = (priors[k] + bad @ logs[k] + good @ others[k] for k in (0, 1))
        either = np.logaddexp(as_good, as_poor)
        fit = share @ either + smoothing * (logs.sum() + others.sum())
        if fit - reached < tolerance:
            return VoteModel(float(prior), [{-1: float(b), 1: float(g)} for b, g in zip(logs[0] - logs[1], others[0] - others[1])])
        belief, reached = np.exp(as_good - either), fit


def score_quality(docs: DataFrame, text_column: str = "text", keep_above: float = 0.5) -> DataFrame:
    """``docs`` without the text, with the measures, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability of a good document. ``base_failed``
    marks texts of under 20 words or with over 30% repeated words, which are
    never kept. An empty table gives an empty result.
    """
    rules = rule_votes()
    measured = text_measures(docs, text_column).drop(text_column)
    measured = measured.withColumn("_votes", F.array(*[v.cast("int") for v in rules.values()]))
    measured = stored(measured, "quality-votes")
    patterns = sorted((list(r["_votes"]), r["count"]) for r in measured.groupBy("_votes").count().collect())
    model = fit_votes(patterns)
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for r, weight in enumerate(model.weights):
        vote = F.col("_votes")[r]
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_above))
        .drop("_votes")
    )
