"""The text operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import (
    byte_bpe, embedding_dedup, html_text, language_id, line_dedup, packing, quality, sentence_spans, simhash, source_mix, toxicity,
)
from wayline.llm.work import WORD, crc_bucket, read_table, stored


def ranks_file(folder: str | None = None) -> str:
    """The token ranks in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_count(text_column: str = "text"):
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    pieces = packing.pack_documents(docs, ranks_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source", "window_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a third of the labelled ones is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents"), crc_bucket("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each passage left only where it first occurs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_spans.drop_repeated_passages(docs)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of sources in the weights 1, 2, 3 takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    mixed = source_mix.mix_sources(stored(docs, "document-sizes"), F.col("size"), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("readings")).alias("taken"), "source")


def documents_without_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that five sources or more share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return line_dedup.drop_boilerplate_lines(docs)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near-duplicate links and group; the smallest id of a group is kept."""
    groups = embedding_dedup.embedding_groups(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return groups.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    prints = stored(docs.select("doc_id", simhash.fingerprint(F.col("text"), shingle_words=3).alias("fingerprint")), "simhash-prints")
    groups = simhash.near_duplicate_groups(prints, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a fifth of the labelled ones is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents"), crc_bucket("doc_id", 5) == 0
    model = language_id.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule measures, probability of good quality and verdict."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    docs, vocabulary = read_table(spark, data_dir, "documents"), tokenizer_file()
    encoded = docs.select("doc_id", byte_bpe.token_ids(F.col("text"), vocabulary).alias("ids"))
    decoded = byte_bpe.text_of_tokens(F.col("ids"), vocabulary)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256"),
    )
