"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

A word list and a list of word beginnings, both learned from labelled documents
and joined to a short fixed list, give densities; further features are how close
such words stand to words of address, and the rates of capitals, punctuation and
disguised spellings. Trees turn the features into a score, and an isotonic fit on
documents the trees have not seen turns scores into probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.work import stored

# Insults that a list needs even where no label shows them.
INSULTS = frozenset("idiot moron stupid scum trash worthless loser pathetic disgusting clown".split())
# Words that address the reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes".split())
# Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

LETTERS = re.compile(r"[^\W\d_]+")
SPELLED = re.compile(r"[\w@$!*.\-]+[^\W\d_]")  # letters, digits and signs up to a last letter
SIGN_INSIDE = re.compile(r"\w[@$!*.\-\d_]")
STEM = 5
FEATURES = (
    "list_density", "stem_density", "list_count", "stem_count", "kinds", "closest_address", "address_density",
    "disguised_hits", "disguised_rate", "capitals", "punctuation", "exclamations", "repeated_letters", "log_words",
)


@dataclass(frozen=True)
class Lexicon:
    words: frozenset[str]
    stems: frozenset[str]


def is_disguised(word: str) -> bool:
    """Whether a word ends in a letter and holds a digit or sign after its first character, like b4d or i-diot."""
    return SPELLED.fullmatch(word) is not None and SIGN_INSIDE.search(word, 0, len(word) - 1) is not None


def closest(places: list[int], others: list[int]) -> int:
    """The least distance between a number of one sorted list and one of the other; 99 without any."""
    if not places or not others:
        return 99
    a, b = np.array(places), np.array(others)
    after = np.searchsorted(b, a)
    return int(min(np.abs(b[np.minimum(after, len(b) - 1)] - a).min(), np.abs(b[np.maximum(after - 1, 0)] - a).min()))


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The values of FEATURES for a whole text, in time proportional to its length; zeros for an empty one."""
    spelled = LETTERS.findall(text)
    words = [w.lower() for w in spelled]
    n, present = len(words) or 1, set(words)
    listed = present & lexicon.words
    stemmed = {w for w in present if w[:STEM] in lexicon.stems} - listed
    found = [i for i, w in enumerate(words) if w in listed or w in stemmed] if listed or stemmed else []
    in_list = sum(words[i] in listed for i in found)
    address = [i for i, w in enumerate(words) if w in ADDRESS] if present & ADDRESS else []
    gap = closest(found, address)
    disguised = [w for w in text.split() if not w.isalpha() and is_disguised(w.strip(".,;:!?\"'()"))]
    plain = [re.sub(r"[^\w]|[\d_]", "", w.lower().translate(DISGUISE)) for w in disguised]
    chars = len(text) or 1
    letters = sum(map(len, spelled)) or 1
    return [
        in_list / n, (len(found) - in_list) / n, in_list, len(found) - in_list, len(listed) + len(stemmed),
        1 / (1 + gap) if found else 0.0, len(address) / n,
        sum(w in lexicon.words for w in plain), len(disguised) / n,
        sum(map(str.isupper, text)) / letters, sum(map(text.count, ".,;:")) / chars, text.count("!") / chars,
        len(re.findall(r"(\w)\1\1", text)) / n, math.log1p(len(words)),
    ]


def add_features(docs: DataFrame, text_column: str, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a struct column ``_f`` of FEATURES."""

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_features(t or "", lexicon) for t in texts], columns=FEATURES, dtype="float64")

    return docs.withColumn("_f", features(F.col(text_column)))


def _gist(words):
    """The smallest hash of five words in a row: near copies mostly share it, other texts don't."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
    return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, 5))))


def learn_lexicon(examples: DataFrame, size: int = 200, least: int = 3) -> Lexicon:
    """The words, and beginnings of longer words, that mark toxic examples most.

    ``examples`` has ``text`` and ``toxic``. Near copies of a text count once. A
    term is ranked by how many toxic texts hold it times how much likelier it is
    there; it must occur in ``least`` toxic texts, in one of a hundred of them,
    and at least ten times as often as in the others.
    """
    all_words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    examples = examples.withColumn("_all", all_words).withColumn("_gist", _gist(F.col("_all")))
    examples = examples.groupBy("toxic", "_gist").agg(F.min("_all").alias("_all"))
    words = F.array_distinct("_all")
    stems = F.array_distinct(F.transform(F.filter("w", lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*"))))
    terms = examples.select("toxic", words.alias("w")).select("toxic", F.explode(F.concat("w", stems)).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
    sizes = examples.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    bad, good = max(sizes["bad"] or 0, 1), max(sizes["all"] - (sizes["bad"] or 0), 1)
    times = (F.col("bad") / bad) / ((F.col("all") - F.col("bad") + 0.5) / good)
    best = counts.where((F.col("bad") >= max(least, bad / 100)) & (times >= 10)).orderBy(F.desc(F.col("bad") * F.log(times)), "term").limit(size)
    found = [r["term"] for r in best.collect()]
    return Lexicon(INSULTS.union(t for t in found if t[-1] != "*"), frozenset(t[:-1] for t in found if t[-1] == "*"))


@dataclass
class ToxicityModel:
    """A fitted lexicon, trees and calibration; without trees every score is ``base``."""

    lexicon: Lexicon
    trees: PipelineModel | None
    calibration: object | None
    base: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` less the text, with ``score``: the probability of toxic text.

        A NULL text scores like an empty one. A column ``score`` is replaced.
        """
        rows = add_features(docs, text_column, self.lexicon)
        if self.trees is None:
            return rows.drop("_f", text_column).withColumn("score", F.lit(self.base))
        rows = _raw_scores(self.trees, rows.drop("score", text_column))
        rows = self.calibration.transform(rows)
        return rows.withColumn("score", F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0))).drop("_raw", "_score")


def _raw_scores(trees: PipelineModel, rows: DataFrame) -> DataFrame:
    rows = rows.select("*", *[F.col(f"_f.{name}").alias(f"_f_{name}") for name in FEATURES]).drop("_f")
    scored = trees.transform(rows).withColumn("_raw", vector_to_array("_probability")[1])
    return scored.drop("_vector", "_margins", "_probability", "_predicted", *[f"_f_{name}" for name in FEATURES])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    per_label: int = 4000,
) -> ToxicityModel:
    """Fit on the texts of at most ``per_label`` ids of each label (0 or 1), drawn by a hash of the id.

    The drawn ids are few enough to be broadcast, so only their texts move. Equal
    texts count once. A quarter of the sample calibrates the score; its classes
    are weighted back to their true sizes. Labels without an id, a value or a
    text are ignored; without examples of both labels there are no trees. The
    same rows give the same model, whatever their order.
    """
    order = F.xxhash64(id_column)
    usable = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
    drawn = usable.groupBy(F.col(label_column).cast("int").alias("toxic"), F.pmod(order, F.lit(per_label)).alias("slot")).agg(
        F.min_by(id_column, order).alias("_id"), F.count(F.lit(1)).alias("n")
    )
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(drawn), "_id").groupBy("toxic", "text").agg(F.min(F.struct("slot", "n")).alias("first"))
    sample = stored(sample.select("toxic", "text", "first.*").coalesce(8), "toxicity-sample")
    sizes = {r["toxic"]: (r["rows"], r["n"]) for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).collect()}
    base = sizes.get(1, (0, 0))[1] / max(1, sum(n for _, n in sizes.values()))
    if len(sizes) < 2:
        return ToxicityModel(Lexicon(INSULTS, frozenset()), None, None, base)
    lexicon = learn_lexicon(sample)
    weight = F.when(F.col("toxic") == 1, sizes[1][1] / sizes[1][0]).otherwise(sizes[0][1] / sizes[0][0])
    rows = add_features(sample.withColumn("_weight", weight), "text", lexicon).drop("text")
    # One order of the few rows, so that sums and with them the trees come out alike in every run.
    rows = stored(rows.repartition(1).sortWithinPartitions("toxic", "slot"), "toxicity-features")
    fit, held = rows.where("slot % 4 > 0"), rows.where("slot % 4 = 0")
    if fit.select("toxic").distinct().count() < 2 or held.isEmpty():
        fit = held = rows
    columns = [f"_f_{name}" for name in FEATURES]
    assembler = VectorAssembler(inputCols=columns, outputCol="_vector")
    trees = GBTClassifier(
        featuresCol="_vector", labelCol="toxic", predictionCol="_predicted", weightCol="_weight",
        maxIter=12, maxDepth=3, stepSize=0.3, seed=3,
    ).setProbabilityCol("_probability").setRawPredictionCol("_margins")
    flat = fit.select("toxic", "_weight", *[F.col(f"_f.{name}").alias(f"_f_{name}") for name in FEATURES])
    model = PipelineModel([assembler, trees.fit(assembler.transform(flat))])
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", weightCol="_weight", predictionCol="_score")
    return ToxicityModel(lexicon, model, calibration.fit(_raw_scores(model, held)), base)
