"""From raw documents to training sequences, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read again,
so a stage can be rerun by itself. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import language_id, line_dedup, packing, simhash, source_mix
from wayline.llm.queries import ranks_file, word_count
from wayline.session import job_dir

MIN_LANGUAGE_SCORE = 0.5

def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: without a letter, or with no language above half the probability.

    Where no document carries a language to learn from, only those without a letter go.
    """
    found = language_id.language_of(F.col("text"), language_id.fit_language_model(docs))
    return docs.where(found["lang_pred"].isNull() | (found["score"] >= MIN_LANGUAGE_SCORE))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that five sources or more share; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the source mixture reads them: a row for every reading."""
    whole = docs.select("doc_id", F.array("source").alias("sources"), word_count().alias("words"), F.struct("*").alias("document"))
    mixed = source_mix.mix_sources(whole, F.col("words"), F.col("sources"))
    readings = F.explode(F.sequence(F.lit(1), F.col("readings").cast("int")))
    return mixed.where("readings > 0").select("document", readings).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents."""
    return packing.pack_documents(docs.select("doc_id", "text", "source"), ranks_file())


STAGES = [
    ("language", identify_language),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = job_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
