"""Remove boilerplate lines: lines that many different sites share.

One aggregate gives every line a HyperLogLog sketch of the sites it occurs on;
sketches merge map-side, so a line found on a third of all pages costs each task
one small sketch. A line whose estimate is well above or below the threshold is
settled; the few near it get an exact count of distinct sites. The first
document (smallest id) that holds a boilerplate line keeps it, so no text is
lost from the corpus when whole documents are copied from site to site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.work import stored

SKETCH_LOG2 = 10
DOUBT = 0.25  # about eight standard errors of such a sketch


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first) for lines found on ``min_sites`` distinct sites or more.

    ``lines`` has ``line`` (a hash), ``site`` and ``id``, and is read twice: store it first.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG2)).alias("sites"), F.min("id").alias("first")
    )
    spread = stored(spread.where(F.col("sites") >= min_sites * (1 - DOUBT)), "line-spread")
    unsure = spread.where(F.col("sites") <= min_sites * (1 + DOUBT))
    exact = (
        lines.join(unsure.select("line"), "line", "left_semi")
        .select("line", "site").distinct()
        .groupBy("line").count().where(F.col("count") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + DOUBT))
    return sure.unionByName(unsure.join(exact.select("line"), "line", "left_semi")).select("line", "first")


def drop_boilerplate_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    min_sites: int = 5,
) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` sites share, plus ``n_dropped_lines``.

    Lines are compared without the white space around them; however short, they
    count, only those without a word always stay. Rows without a site count as one site,
    rows without an id never keep a shared line. A NULL text stays NULL, and a
    text that consists of boilerplate becomes empty. Rows that repeat an id
    and a text are treated alike.
    """
    trimmed = lambda x: F.regexp_replace(x, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    digest = lambda x: F.when(trimmed(x) != "", F.xxhash64(trimmed(x)))
    text = F.col(text_column)
    hashes = F.array_distinct(F.array_compact(F.transform(F.split(text, "\n"), digest)))
    lines = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("print"),
        F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"), F.explode(hashes).alias("line"),
    )
    lines = stored(lines, "lines")
    shared = stored(boilerplate_lines(lines, min_sites), "boilerplate")
    hits = (
        lines.join(shared, "line")
        .where(~F.col("id").eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias("_id"), F.col("print").alias("_print"))
        .agg(F.collect_set("line").alias("_drop"))
    )
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_print"))
    joined = docs.drop("n_dropped_lines").join(hits.hint("merge"), same, "left")  # one plan at every size
    parts = F.split(text, "\n")
    left = F.filter(parts, lambda x: ~F.coalesce(F.array_contains("_drop", digest(x)), F.lit(False)))
    joined = joined.withColumn("_left", F.when(F.col("_drop").isNotNull(), left))
    return (
        joined.withColumn("n_dropped_lines", F.coalesce(F.size(parts) - F.size("_left"), F.lit(0)))
        .withColumn(text_column, F.coalesce(F.array_join("_left", "\n"), text))
        .drop("_id", "_print", "_drop", "_left")
    )
