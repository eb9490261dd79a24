"""Grouping reports over clean trips.

Every aggregate here is a plain ``groupBy``: Spark combines map-side before the
shuffle, so a hot key (one busy region, one busy provider) only ever ships one
partial row per task instead of its trips.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.times import calendar_fields, time_of_day, week_start
from wayline.operators.features import with_cells
from wayline.schema import GROUP_KEYS


def datasource_list(datasource: Column) -> Column:
    """Distinct non-NULL datasources, sorted by code point and joined with ', '; NULL if none."""
    names = F.array_sort(F.collect_set(datasource))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def _group_keys(trips: DataFrame) -> DataFrame:
    return with_cells(trips).withColumn("time_of_day", time_of_day(F.col("datetime")))


def group_similar_trips(trips: DataFrame) -> DataFrame:
    """Trips that share region, time of day, origin cell and destination cell.

    NULL keys form their own groups; ``trip_count`` counts every trip of the
    group and ``datasources`` lists its distinct datasources.
    """
    return _count_groups(_group_keys(trips), F.count(F.lit(1)))


def _count_groups(keyed: DataFrame, trip_count: Column) -> DataFrame:
    """Count by group and datasource first, so only the few datasources of a group are collected."""
    per_source = keyed.groupBy(*GROUP_KEYS, "datasource").agg(trip_count.alias("n"))
    return per_source.groupBy(*GROUP_KEYS).agg(
        F.sum("n").alias("trip_count"), datasource_list(F.col("datasource")).alias("datasources")
    )


def group_similar_trips_complete(trips: DataFrame) -> DataFrame:
    """Similar-trip groups that leave out trips with a missing region or cell.

    ``trip_count`` counts only trips that carry a datasource, so a group whose
    trips all lack one has count 0 and no datasources.
    """
    keyed = _group_keys(trips).dropna(subset=[k for k in GROUP_KEYS if k != "time_of_day"])
    return _count_groups(keyed, F.count("datasource"))


def repeated_trip_groups(groups: DataFrame, min_count: int = 2) -> DataFrame:
    """Similar-trip groups holding at least ``min_count`` trips."""
    return groups.where(F.col("trip_count") >= min_count)


def top_similar_trips(groups: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest groups, ties broken by the group keys ascending, NULLs last."""
    order = [F.col("trip_count").desc()] + [F.col(k).asc_nulls_last() for k in GROUP_KEYS]
    top = groups.orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *GROUP_KEYS, "trip_count", "datasources")


def _count_by(values: DataFrame, key: str, column: Column) -> DataFrame:
    return (
        values.select(column.alias(key))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def trips_per_region(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "region", F.col("region"))


def trips_per_datasource(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "datasource", F.col("datasource"))


def trips_per_hour(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "hour", F.hour("datetime").cast("int"))


def trips_per_weekday(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "day_of_week", F.date_format("datetime", "EEEE"))


def trips_per_month(trips: DataFrame) -> DataFrame:
    return _count_by(trips, "month", F.date_format("datetime", "MMMM"))


def trip_distribution_report(trips: DataFrame) -> DataFrame:
    """Counts by region, datasource, hour, weekday and month from one scan.

    Each trip becomes one (dimension, value) row per dimension; the partial
    aggregate collapses them before the single shuffle.
    """
    fields = calendar_fields(F.col("datetime"))
    pairs = F.array(
        F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
        F.struct(F.lit("datasource").alias("dimension"), F.col("datasource").alias("value")),
        F.struct(F.lit("hour").alias("dimension"), fields["hour"].cast("string").alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), fields["day_of_week"].alias("value")),
        F.struct(F.lit("month").alias("dimension"), fields["month"].alias("value")),
    )
    return (
        trips.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def trip_distribution_lines(trips: DataFrame) -> DataFrame:
    """The five distributions as printed: hours in sequence, every other one largest first.

    Ties go to the lower value. Only the counts are ordered, never trips.
    """
    sections = [("region", "REGION"), ("datasource", "DATASOURCE"), ("hour", "HOUR OF THE DAY"),
                ("weekday", "DAY OF THE WEEK"), ("month", "MONTH")]
    titles = F.create_map(*[F.lit(x) for i, (name, title) in enumerate(sections, 1)
                            for x in (name, f"{i}TOTAL TRIPS PER {title}")])
    hour = F.when(F.col("dimension") == "hour", F.col("value").cast("int"))
    order = Window.partitionBy("dimension").orderBy(hour, F.col("trip_count").desc(), "value")
    lines = trip_distribution_report(trips).withColumn("position", F.row_number().over(order).cast("int"))
    title = titles[F.col("dimension")]
    return lines.select(
        F.substring(title, 1, 1).cast("int").alias("section"), F.substr(title, F.lit(2)).alias("title"),
        "position", "value", "trip_count",
    ).orderBy("section", "position")


def trip_cube(trips: DataFrame) -> DataFrame:
    """Trips, origin cells and active days for every choice of dimensions to total over.

    The dimensions are region, datasource, month and time of day. Trips are first
    counted by all four and the origin cell, and by all four and the day. The
    sixteen groupings then expand those two lists: neither the trips nor every
    cell on every day. What is distinct is counted as rows of the second step.
    """
    dimensions = ["region", "datasource", "month", "time_of_day"]
    keyed = _group_keys(trips).withColumn("month", F.to_date(F.date_trunc("month", "datetime")))
    both = F.col("origin_latitude").isNotNull() & F.col("origin_longitude").isNotNull()
    placed = keyed.withColumn("origin", F.when(both, F.struct("origin_latitude", "origin_longitude")))
    counted = ["origin", "trip_date"]
    lists = placed.groupingSets([[*dimensions, c] for c in counted], *dimensions, *counted).agg(
        F.grouping("origin").alias("is_day"), F.count(F.lit(1)).alias("n")
    )
    kept = [list(chosen) for size in range(len(dimensions) + 1) for chosen in combinations(dimensions, size)]
    totals = lists.groupingSets([[*k, "is_day", *counted] for k in kept], *dimensions, "is_day", *counted).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 1, F.lit(d)) for d in dimensions]).alias("totalled"), F.sum("n").alias("n")
    )
    return totals.groupBy("totalled", *dimensions).agg(
        F.sum(F.when(F.col("is_day") == 0, F.col("n"))).alias("trip_count"),
        F.count("origin").alias("origin_cells"),
        F.count("trip_date").alias("active_days"),
    )


def region_datasource_matrix(trips: DataFrame) -> DataFrame:
    """Trips per (region, datasource) and the pair's share of the region's trips."""
    pairs = trips.groupBy("region", "datasource").agg(F.count(F.lit(1)).alias("trip_count"))
    # The window runs over the pre-aggregated pairs, not over trips.
    region_total = F.sum("trip_count").over(Window.partitionBy("region"))
    return pairs.withColumn("share", F.col("trip_count") / region_total)


def region_time_of_day_mix(trips: DataFrame) -> DataFrame:
    """Share of each region's trips in the morning, afternoon and night."""
    counts = (
        trips.where(F.col("region").isNotNull())
        .groupBy("region", time_of_day(F.col("datetime")).alias("time_of_day"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    region_total = F.sum("trip_count").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("trip_count") / region_total)


def datasource_activity(trips: DataFrame) -> DataFrame:
    """Per datasource: trips, regions covered, first and last trip, active weeks.

    Distinct counts run over a (datasource, region, week) pre-aggregate, so the
    trips themselves are shuffled once, already combined.
    """
    cube = (
        trips.where(F.col("datasource").isNotNull())
        .groupBy("datasource", "region", week_start(F.col("datetime")).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("datetime").alias("first_trip"),
            F.max("datetime").alias("last_trip"),
        )
    )
    return cube.groupBy("datasource").agg(
        F.sum("n").alias("trip_count"),
        F.count_distinct("region").alias("region_count"),
        F.min("first_trip").alias("first_trip"),
        F.max("last_trip").alias("last_trip"),
        F.count_distinct("week").alias("active_weeks"),
    )


def canonical_region(region: Column) -> Column:
    """Region text without surrounding white space, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(region, r"(?U)^\s+|\s+$", ""))


def region_name_variants(trips: DataFrame) -> DataFrame:
    """Region names written in more than one way (case or surrounding spaces only)."""
    per_text = (
        trips.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_text.groupBy(canonical_region(F.col("region")).alias("canonical"))
        .agg(
            F.array_sort(F.collect_list("region")).alias("variants"),
            F.sum("n").alias("trip_count"),
        )
        .where(F.size("variants") >= 2)
    )
