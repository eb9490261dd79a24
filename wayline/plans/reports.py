"""Read-only reports over the feed tables.

Each function takes a SparkSession and the folder holding ``trip_lines``,
``landed_files`` and ``region_areas``, cleans the lines (one row per distinct
file_name and line_no) and returns a lazy DataFrame. Parameters default to
the examples the reports were first written for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators import aggregates, approx, areas, classify, clustering, curation, density_map, graph, handover, landing, pools
from wayline.operators import ranking, restated, service_areas, weekly
from wayline.operators.cleaning import clean_coordinates as _clean_coordinates
from wayline.operators.cleaning import clean_trip_lines
from wayline.operators.features import trip_features as _trip_features
from wayline.operators.filters import bbox_destination as _bbox_destination
from wayline.operators.filters import bbox_either as _bbox_either
from wayline.operators.filters import bbox_origin as _bbox_origin
from wayline.operators.filters import filter_datasource as _filter_datasource
from wayline.operators.filters import filter_region as _filter_region
from wayline.schema import BoundingBox
from wayline.sources.tables import (
    read_arrival_lines,
    read_file_arrivals,
    read_handover_lines,
    read_landed_files,
    read_region_areas,
    read_trip_lines,
)

# The box the saved SQL reports fix: latitude 40 to 50, longitude 7 to 11.
NORTHERN_BOX = {"min_lat": 40.0, "max_lat": 50.0, "min_lon": 7.0, "max_lon": 11.0}
# The console report's box, longitude read as x: latitude 44 to 48, longitude 7.49 to 13.
ALPINE_BOX = {"min_lat": 44.0, "max_lat": 48.0, "min_lon": 7.49, "max_lon": 13.0}


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trip_lines(read_trip_lines(spark, data_dir))


def _box(box: dict | BoundingBox) -> BoundingBox:
    return box if isinstance(box, BoundingBox) else BoundingBox(**box)


# -- clean table views -------------------------------------------------------

def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_audit(clean_trips(spark, data_dir))


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_coordinates(read_trip_lines(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trip_features(clean_trips(spark, data_dir))


def filter_region(spark: SparkSession, data_dir: str, region: str = "São Quintela") -> DataFrame:
    return _filter_region(clean_trips(spark, data_dir), region)


def filter_datasource(spark: SparkSession, data_dir: str, datasource: str = "trackr_app") -> DataFrame:
    return _filter_datasource(clean_trips(spark, data_dir), datasource)


def bbox_origin(spark: SparkSession, data_dir: str, box: dict | BoundingBox = NORTHERN_BOX) -> DataFrame:
    return _bbox_origin(clean_trips(spark, data_dir), _box(box))


def bbox_destination(spark: SparkSession, data_dir: str, box: dict | BoundingBox = NORTHERN_BOX) -> DataFrame:
    return _bbox_destination(clean_trips(spark, data_dir), _box(box))


def bbox_either(spark: SparkSession, data_dir: str, box: dict | BoundingBox = NORTHERN_BOX) -> DataFrame:
    return _bbox_either(clean_trips(spark, data_dir), _box(box))


# -- similar trips -------------------------------------------------------------

def group_similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.group_similar_trips(clean_trips(spark, data_dir))


def group_similar_trips_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.group_similar_trips_complete(clean_trips(spark, data_dir))


def repeated_trip_groups(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    return aggregates.repeated_trip_groups(group_similar_trips(spark, data_dir), min_count)


def top_similar_trips(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return aggregates.top_similar_trips(group_similar_trips(spark, data_dir), n)


# -- distributions ---------------------------------------------------------------

def trips_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.trips_per_region(clean_trips(spark, data_dir))


def trips_per_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.trips_per_datasource(clean_trips(spark, data_dir))


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.trips_per_hour(clean_trips(spark, data_dir))


def trips_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.trips_per_weekday(clean_trips(spark, data_dir))


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.trips_per_month(clean_trips(spark, data_dir))


def trip_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.trip_distribution_report(clean_trips(spark, data_dir))


def region_datasource_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.region_datasource_matrix(clean_trips(spark, data_dir))


def region_time_of_day_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.region_time_of_day_mix(clean_trips(spark, data_dir))


def datasource_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.datasource_activity(clean_trips(spark, data_dir))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.region_name_variants(clean_trips(spark, data_dir))


# -- rankings --------------------------------------------------------------------

def top_regions(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return ranking.top_regions(clean_trips(spark, data_dir), k)


def trips_in_top_regions(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return ranking.trips_in_top_regions(clean_trips(spark, data_dir), k)


def latest_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.latest_per_region(clean_trips(spark, data_dir))


def latest_datasource_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.latest_datasource_top_regions(clean_trips(spark, data_dir), 2)


def busiest_origin_cells(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ranking.busiest_origin_cells(clean_trips(spark, data_dir), n)


def regions_of_datasource(spark: SparkSession, data_dir: str, datasource: str = "trackr_app") -> DataFrame:
    return ranking.regions_of_datasource(clean_trips(spark, data_dir), datasource)


# -- weekly ------------------------------------------------------------------------

def weekly_counts(spark: SparkSession, data_dir: str, region: str = "Brastov") -> DataFrame:
    return weekly.weekly_counts(clean_trips(spark, data_dir), region)


def weekly_counts_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_counts_all_regions(clean_trips(spark, data_dir))


def weekly_cell_counts(spark: SparkSession, data_dir: str, box: dict | BoundingBox = NORTHERN_BOX) -> DataFrame:
    return weekly.weekly_cell_counts(clean_trips(spark, data_dir), _box(box))


def weekly_avg_region(spark: SparkSession, data_dir: str, region: str = "Brastov") -> DataFrame:
    return weekly.weekly_avg_region(clean_trips(spark, data_dir), region)


def weekly_avg_bbox_per_cell(
    spark: SparkSession, data_dir: str, box: dict | BoundingBox = NORTHERN_BOX
) -> DataFrame:
    return weekly.weekly_avg_bbox_per_cell(clean_trips(spark, data_dir), _box(box))


def weekly_avg_area(
    spark: SparkSession,
    data_dir: str,
    box: dict | BoundingBox | None = None,
    region: str | None = None,
    mode: str = "origin",
) -> DataFrame:
    return weekly.weekly_avg_area(
        clean_trips(spark, data_dir), _box(box) if box is not None else None, region, mode
    )


def weekly_avg_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_avg_by_region(clean_trips(spark, data_dir))


def empty_weeks_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.empty_weeks_by_region(clean_trips(spark, data_dir))


def weekly_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_trend_by_region(clean_trips(spark, data_dir))


def weekly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_volume_anomalies(clean_trips(spark, data_dir))


def forecast_weekly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.forecast_weekly_trips(clean_trips(spark, data_dir))


# -- areas -------------------------------------------------------------------------

def trips_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.trips_in_areas(clean_trips(spark, data_dir), read_region_areas(spark, data_dir))


def weekly_avg_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.weekly_avg_per_area(clean_trips(spark, data_dir), read_region_areas(spark, data_dir))


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_flow_matrix(clean_trips(spark, data_dir), read_region_areas(spark, data_dir))


def adaptive_trip_map(spark: SparkSession, data_dir: str, max_trips: int = 1000, max_level: int = 20) -> DataFrame:
    """Trip origins counted in cells that are small where trips are dense."""
    return density_map.adaptive_trip_map(clean_trips(spark, data_dir), max_trips, max_level)


def points_outside_region_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.points_outside_region_area(
        clean_trips(spark, data_dir), read_region_areas(spark, data_dir)
    )


# -- landing log -------------------------------------------------------------------

def late_lines_report(spark: SparkSession, data_dir: str, late_hours: float = 48.0) -> DataFrame:
    return landing.late_lines_report(
        clean_trips(spark, data_dir), read_landed_files(spark, data_dir), late_hours
    )


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.reconcile_landed_files(
        read_landed_files(spark, data_dir), read_trip_lines(spark, data_dir)
    )


def landing_delay_by_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_delay_by_datasource(read_landed_files(spark, data_dir))


def datasource_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.datasource_mismatch(read_trip_lines(spark, data_dir), read_landed_files(spark, data_dir))


def provider_silence_gaps(spark: SparkSession, data_dir: str, min_days: int = 1) -> DataFrame:
    return landing.provider_silence_gaps(
        clean_trips(spark, data_dir), read_landed_files(spark, data_dir), min_days
    )


def provider_handover_report(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Trips that two providers both report, between the same cells and minutes apart."""
    reports = handover.provider_reports(
        read_trip_lines(spark, data_dir), read_landed_files(spark, data_dir), read_handover_lines(spark, data_dir)
    )
    return handover.double_reports(reports, minutes)


def monthly_provider_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many real trips each provider ran in each month, and how far they went."""
    trips = curation.curated_trips(
        read_trip_lines(spark, data_dir), read_landed_files(spark, data_dir), read_region_areas(spark, data_dir)
    )
    return curation.monthly_kilometres(trips)


def provider_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each provider operates in a region, and its share of the trips that start there."""
    areas = read_region_areas(spark, data_dir)
    trips = curation.curated_trips(read_trip_lines(spark, data_dir), read_landed_files(spark, data_dir), areas)
    return service_areas.provider_service_areas(trips, areas)


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_trip_report(read_trip_lines(spark, data_dir))


# -- estimates ---------------------------------------------------------------------

def approx_distinct_cells_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_cells_per_region(clean_trips(spark, data_dir))


def approx_similar_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_similar_group_count(clean_trips(spark, data_dir))


def approx_landing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_landing_lag_quantiles(
        clean_trips(spark, data_dir), read_landed_files(spark, data_dir)
    )


def approx_top_origin_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_origin_cells(clean_trips(spark, data_dir))


def sampled_weekly_avg_by_region(spark: SparkSession, data_dir: str, rate: float = 0.1) -> DataFrame:
    # Sample lines by key before cleaning, so the de-duplicating shuffle only
    # moves the sampled lines.
    sampled = clean_trip_lines(approx.line_sample(read_trip_lines(spark, data_dir), rate))
    return approx.sampled_weekly_avg_by_region(sampled, rate)


def restated_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated.restated_file_changes(read_file_arrivals(spark, data_dir), read_arrival_lines(spark, data_dir))


def weekly_report_revisions(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """How far each week's reported trips still moved after its report ran."""
    history = restated.restated_trip_history(read_file_arrivals(spark, data_dir), read_arrival_lines(spark, data_dir))
    return restated.weekly_report_revisions(history, days)


def shared_ride_pools(spark: SparkSession, data_dir: str, minutes: float = 15) -> DataFrame:
    return pools.shared_ride_pools(read_trip_lines(spark, data_dir), minutes)


# -- graph, clustering, learning -----------------------------------------------------

def connected_cell_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_cell_zones(clean_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.cell_flow_rank(clean_trips(spark, data_dir))


def origin_hotspot_kmeans(spark: SparkSession, data_dir: str, region: str = "Velmora", k: int = 5) -> DataFrame:
    return clustering.origin_hotspot_kmeans(clean_trips(spark, data_dir), region, k)


def datasource_from_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.datasource_from_trip_features(
        clean_trips(spark, data_dir), read_landed_files(spark, data_dir)
    )

