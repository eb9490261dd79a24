"""Spelling variants: words one edit apart, grouped under the form that is written far more often.

The search is asymmetric. One word of a pair, the longer if they differ in
length, gives two disjoint chunks: its halves. One edit leaves a chunk whole,
and in the other word that chunk starts at the same place or one earlier. So
every word also gives its grams at those places, and chunks meet equal grams in
one join; the edit distance of what meets is then checked.

Common halves, such as '-ation', would bring thousands of words together. So the
half that holds the edit is cut in two chunks in its turn, and a pair has to
agree in the chunk that stays whole there as well.

Every join is a sort-merge join: all sides grow with the number of words, and a
word's several keys aren't in the size by which Spark would pick a broadcast.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.work import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LONG_TEXT = 1_000_000  # characters from which words are read one by one
COUNTED = 200_000  # distinct words a task counts before it passes them on


def ascii_lower(text: str) -> str:
    return text.encode("utf-8", "replace").lower().decode()


def count_words(docs: DataFrame, text_column: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters with A-Z in lower case, and how often all texts hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            found = [(w, n) for w, n in counts.items() if len(w) >= min_chars]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                text = ascii_lower(value.as_py() or "")
                counts.update(RUN.findall(text) if len(text) < LONG_TEXT else (m[0] for m in RUN.finditer(text)))
                if len(counts) > COUNTED:
                    yield passed_on()
        yield passed_on()

    partial = docs.select(text_column).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _places(length: Column) -> list[tuple[Column, Column]]:
    """Begin and end of the part that may hold the edit: each half of a word, cut in two again."""
    half = lambda x: F.floor(x / 2).cast("int")
    middle = half(length)
    quarters = [F.lit(0), half(middle), middle, middle + half(length - middle), length]
    return list(zip(quarters, quarters[1:]))


def _keys(longer: Column, shift: int) -> Column:
    """What stands around each place of an edit, as hashes.

    ``longer`` is the length of the pair's longer word; ``shift`` says by how
    much this word is shorter, and so how much earlier its last part starts.
    """
    word = F.col("word")
    return F.array(*[
        F.xxhash64(F.lit(i), longer, F.substring(word, F.lit(1), begin), F.substring(word, end + (1 - shift), longer))
        for i, (begin, end) in enumerate(_places(longer))
    ])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct words one inserted, deleted or replaced character apart, both ways."""
    length = F.length("word")
    chunks = words.select(F.explode(_keys(length, 0)).alias("key"), "word", "n")
    grams = words.select(F.explode(F.concat(_keys(length, 0), _keys(length + 1, 1))).alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    once = (F.length("word") > F.length("near")) | (F.col("word") < F.col("near"))
    met = chunks.join(grams.hint("merge"), "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def spelling_variants(docs: DataFrame, text_column: str = "text", min_chars: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """Every word of the texts with its likely right form.

    ``docs`` needs only the text; NULL and empty texts hold no words. Words are
    runs of Latin letters with A-Z in lower case, of ``min_chars`` or more
    characters and ``min_count`` or more occurrences (n). n_near counts the words
    one edit away. form is the most frequent of them (ties: the first in code
    point order) if it occurs ``factor`` times as often as the word, with form_n
    occurrences. root follows forms to the last one.
    """
    words = stored(count_words(docs, text_column, min_chars, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near.hint("merge"), "word", "left")
    more = -F.col("best.n") >= factor * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(more, F.col("best.near")).alias("form"), F.when(more, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step at least doubles the count for factor 2, so chains are short; a round doubles the steps taken.
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, 2), factor)
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
