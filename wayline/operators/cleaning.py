"""Turn landed trip lines into clean trips, and find the lines cleaning rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.points import clean_point_text, point_lon_lat
from wayline.functions.times import parse_trip_datetime
from wayline.schema import CSV_FIELDS

LINE_KEY = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a resent file's copies count once.

    Copies of a key are identical, so any survivor will do. Catalyst prunes
    the columns a caller never reads before the shuffle on the key.
    """
    return lines.dropDuplicates(LINE_KEY)


def distinct_trips(lines: DataFrame) -> DataFrame:
    """One raw line per trip: lines of a file with equal texts are copies, and the lowest number stands for them."""
    return lines.groupBy("file_name", *CSV_FIELDS).agg(F.min("line_no").alias("line_no"))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse points and times of raw lines without de-duplicating them.

    ``keep`` names further columns carried through unchanged after line_no.
    """
    o_lon, o_lat = point_lon_lat(F.col("origin_coord"))
    d_lon, d_lat = point_lon_lat(F.col("destination_coord"))
    parsed = lines.select(
        F.col("region"),
        o_lon.alias("origin_lon"),
        o_lat.alias("origin_lat"),
        d_lon.alias("destination_lon"),
        d_lat.alias("destination_lat"),
        parse_trip_datetime(F.col("datetime")).alias("datetime"),
        F.col("datasource"),
        F.col("file_name"),
        F.col("line_no"),
        *keep,
    )
    return parsed.select(
        "region", "origin_lon", "origin_lat", "destination_lon", "destination_lat",
        "datetime", "datasource", F.to_date("datetime").alias("trip_date"),
        "file_name", "line_no", *keep,
    )


def parse_lines_once(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``parse_lines``, for jobs that filter or join on the parsed points and times.

    Catalyst moves a condition on a parsed column below the projection that
    parses it, and every condition then parses the text again. It moves none
    below a generated row, so here each text is parsed once.
    """
    others = ["region", "datasource", "file_name", "line_no", *keep]
    fields = ["origin_lon", "origin_lat", "destination_lon", "destination_lat", "datetime"]
    parsed = parse_lines(lines, keep).select(*others, F.struct(*fields).alias("parsed"))
    return parsed.select(*others, F.inline(F.array("parsed"))).select(
        "region", *fields, "datasource", F.to_date("datetime").alias("trip_date"), "file_name", "line_no", *keep
    )


def clean_trip_lines(lines: DataFrame) -> DataFrame:
    """The clean trip table of a set of landed lines.

    One row per distinct (file_name, line_no). Region and datasource keep their
    text exactly (NULL kept). Invalid points become NULL coordinates and
    invalid times a NULL datetime; the row itself always stays.

    Parsing is written into the de-duplicating aggregate (over the first copy
    of each field), so it runs after the shuffle on the line key, once per
    line, and a filter on a parsed column stays above the aggregate instead of
    repeating the parse below it. Unused columns are pruned before the shuffle.
    """
    o_lon, o_lat = point_lon_lat(F.first("origin_coord"))
    d_lon, d_lat = point_lon_lat(F.first("destination_coord"))
    # Region and datasource join the line key: copies of a line carry the same
    # text, so the groups do not change, and a filter on either field now
    # reaches the scan and shrinks the shuffle instead of running after it.
    parsed = lines.groupBy("file_name", "line_no", "region", "datasource").agg(
        o_lon.alias("origin_lon"),
        o_lat.alias("origin_lat"),
        d_lon.alias("destination_lon"),
        d_lat.alias("destination_lat"),
        parse_trip_datetime(F.first("datetime")).alias("datetime"),
    )
    return parsed.select(
        "region", "origin_lon", "origin_lat", "destination_lon", "destination_lat",
        "datetime", "datasource", F.to_date("datetime").alias("trip_date"),
        "file_name", "line_no",
    )


def _rejections(origin, destination, when) -> list:
    return [
        origin.alias("raw_origin"),
        destination.alias("raw_destination"),
        when.alias("raw_datetime"),
        (origin.isNotNull() & point_lon_lat(origin)[0].isNull()).alias("bad_origin"),
        (destination.isNotNull() & point_lon_lat(destination)[0].isNull()).alias("bad_destination"),
        (when.isNotNull() & parse_trip_datetime(when).isNull()).alias("bad_datetime"),
    ]


def _quarantine_rows(flagged: DataFrame) -> DataFrame:
    reasons = F.concat_ws(
        ",",
        F.when(F.col("bad_datetime"), F.lit("bad_datetime")),
        F.when(F.col("bad_destination"), F.lit("bad_destination")),
        F.when(F.col("bad_origin"), F.lit("bad_origin")),
    )
    return flagged.where(F.col("bad_origin") | F.col("bad_destination") | F.col("bad_datetime")).select(
        "file_name", "line_no", reasons.alias("reasons"), "raw_origin", "raw_destination", "raw_datetime"
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line whose point or time text cleaning rejects.

    ``reasons`` lists the codes that hold (bad_datetime, bad_destination,
    bad_origin), sorted and comma-joined. Empty fields are never a reason.
    Like the clean trips, the parse sits inside the de-duplicating aggregate,
    so each text is parsed once.
    """
    per_line = lines.groupBy("file_name", "line_no").agg(
        *_rejections(F.first("origin_coord"), F.first("destination_coord"), F.first("datetime"))
    )
    return _quarantine_rows(per_line)


def faults_per_file(lines: DataFrame) -> DataFrame:
    """Each file's distinct lines and those with a point or time text that cleaning rejects."""
    per_line = lines.groupBy("file_name", "line_no").agg(
        *_rejections(F.first("origin_coord"), F.first("destination_coord"), F.first("datetime"))
    )
    faulty = F.col("bad_origin") | F.col("bad_destination") | F.col("bad_datetime")
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(faulty).alias("faulty_lines")
    )


def quarantine_distinct_lines(distinct: DataFrame) -> DataFrame:
    """The quarantine rows of lines that are already one per (file_name, line_no)."""
    flagged = distinct.select(
        "file_name",
        "line_no",
        *_rejections(F.col("origin_coord"), F.col("destination_coord"), F.col("datetime")),
    )
    return _quarantine_rows(flagged)


def clean_coordinates(lines: DataFrame) -> DataFrame:
    """Every distinct line with both point fields rewritten to ``POINT (lon lat)``.

    A malformed point becomes NULL and the line stays; the other fields pass
    through unchanged.
    """
    return distinct_lines(lines).select(
        "file_name",
        "line_no",
        "region",
        clean_point_text(F.col("origin_coord")).alias("origin_coord"),
        clean_point_text(F.col("destination_coord")).alias("destination_coord"),
        "datetime",
        "datasource",
    )
