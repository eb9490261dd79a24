"""Remove passages that repeat across documents, by runs of consecutive sentences.

From every sentence a run starts that takes in the following ones until it has
at least ``min_sentences`` sentences and ``min_words`` words; at every sentence a
run ends that takes in as many of the preceding ones. Equal runs meet by
their hash over the whole corpus. The first (by document id, then place) stays;
every sentence that another one covers is removed. Runs overlap, so a shared
passage of any length goes as a whole, wherever it stands in a document.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.work import stored

# A sentence ends with its marks, closing quotes and white space, or with its line; white space before a text is part of it.
SENTENCE = re.compile(r"""\s*+(?:[^.!?\n]++|[.!?]++(?!["')\]]*+(?:\s|$)))*+(?:[.!?]++["')\]]*+\s*|\n\s*|$)""")
CLAUSE = re.compile(r"(?<=[,;:]\s)(?=\S)")
WORD = re.compile(r"\s*+\S++\s*+")
LONG_SENTENCE = 12
LONG_CLAUSE = 14


def pieces(clause: str) -> list[str]:
    """A clause cut after about every eighth word, and after LONG_CLAUSE words at the latest.

    A word's own hash tells whether a cut follows, so a passage is cut alike
    wherever it stands, from the first such word on.
    """
    found, words, start = [], WORD.findall(clause), 0
    for end, word in enumerate(words, 1):
        marked = zlib.crc32(word.strip().encode("utf-8", "surrogatepass")) % 8 == 0
        if marked or end - start == LONG_CLAUSE or end == len(words):
            found.append("".join(words[start:end]))
            start = end
    return found


def sentences(text: str) -> list[str]:
    """The sentences of a text; joined, they are the text again.

    Those of more than LONG_SENTENCE words are split into clauses, or else a
    passage of two or three long sentences, the outer ones cut short, would
    leave no whole run. Clauses of more than LONG_CLAUSE words are cut into
    pieces, so that texts without punctuation have runs as well.
    """
    found = []
    for s in SENTENCE.findall(text):
        for clause in CLAUSE.split(s) if len(s.split()) > LONG_SENTENCE else [s] if s else []:
            found += pieces(clause) if len(clause.split()) > LONG_CLAUSE else [clause]
    return found


def sentence_runs(text: str, min_sentences: int, min_words: int) -> list[tuple[int, int, int]]:
    """(first sentence, sentences, hash) of the shortest long-enough runs that start or end at every sentence."""
    words = [s.split() for s in sentences(text)]
    lines, sizes = [" ".join(w) for w in words], [len(w) for w in words]
    runs, start, held, fresh = [], 0, 0, 0
    for end, size in enumerate(sizes, 1):
        held += size
        while end - start > min_sentences and held - sizes[start] >= min_words:
            held -= sizes[start]
            start += 1
        if end - start < min_sentences or held < min_words:
            continue
        for at in range(min(fresh, start), start + 1):  # without a fresh start, the run is there for its end
            line = " ".join(lines[at:end]).encode("utf-8", "surrogatepass")
            runs.append((at, end - at, xxhash.xxh64_intdigest(line) - (1 << 63)))
        fresh = start + 1
    return runs


def drop_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_sentences: int = 2, min_words: int = 15
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_sentences`` removed sentences as ``n_removed``.

    White space between words makes no difference. NULL and empty texts stay as
    they are; a document that only repeats others becomes an empty text. Rows
    with a NULL id come last in the order that decides which run stays; rows that
    repeat an id and a text are treated alike. A column ``n_removed`` is replaced.
    """

    @F.pandas_udf("at array<int>, n array<int>, run array<long>")
    def runs_of(texts: pd.Series) -> pd.DataFrame:
        found = [np.array(sentence_runs(t or "", min_sentences, min_words), dtype="int64").reshape(-1, 3) for t in texts]
        columns = {"at": "int32", "n": "int32", "run": "int64"}  # far smaller than an object a run
        return pd.DataFrame({c: pd.Series([f[:, i].astype(kind) for f in found], dtype=object) for i, (c, kind) in enumerate(columns.items())})

    @F.pandas_udf("string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        drops = map(set, gone)
        return pd.Series(["".join([s for i, s in enumerate(sentences(t)) if i not in drop]) for t, drop in zip(texts, drops, strict=True)])

    text = F.col(text_column)
    place = F.struct(F.col("id").isNull().alias("last"), "id", "print", "at", "n")
    runs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("print"), runs_of(text).alias("r"))
    runs = runs.select("id", "print", F.explode(F.arrays_zip("r.at", "r.n", "r.run")).alias("r"))
    runs = stored(runs.select("id", "print", "r.at", "r.n", "r.run"), "sentence-runs")
    firsts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
    firsts = stored(firsts.where("times > 1").select("run", "first"), "repeated-runs")
    again = runs.join(firsts, "run").where(place != F.col("first"))
    own = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("print") == F.col("first.print"))
    # Where a text repeats the same words over and over, runs overlap the first one, which stays whole.
    begin = F.when(own, F.greatest("at", F.col("first.at") + F.col("first.n"))).otherwise(F.col("at"))
    again = again.select("id", "print", begin.alias("begin"), (F.col("at") + F.col("n") - 1).alias("end")).where("begin <= end")
    gone = again.select("id", "print", F.explode(F.sequence("begin", "end")).alias("sentence"))
    gone = gone.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(F.collect_set("sentence").alias("_gone"))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_print"))
    joined = docs.drop("n_removed").join(gone.hint("merge"), same, "left")  # one plan at every size
    changed = F.col("_gone").isNotNull()
    trimmed = cut(F.when(changed, text).otherwise(""), F.coalesce("_gone", F.array().cast("array<int>")))
    return (
        joined.withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
        .withColumn(text_column, F.when(changed, trimmed).otherwise(text))
        .drop("_id", "_print", "_gone")
    )
