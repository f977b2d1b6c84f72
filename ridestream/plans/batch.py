"""Batch jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``, reads ``geo_records``,
``lifecycle_records`` and/or ``risk_zones`` from ``data_dir``, and returns
its result as a DataFrame. Jobs whose purpose is to write a table (clean
points, lakes, quarantine) write under the session's shared checkpoint folder
and return what a reader of that table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions.event_time import parse_event_time
from ridestream.functions.records import lifecycle_events, parse_geolocation
from ridestream.functions.schemas import GEO_EVENTS_COLUMNS, LIFECYCLE_EVENTS_COLUMNS, PLACEHOLDER_TRIP_ID
from ridestream.operators import (
    alerts,
    approx,
    clusters,
    companions,
    demand,
    dispatch,
    drivers,
    feeds,
    fraud,
    geofence,
    grid,
    models,
    payments,
    routes,
    routing,
    simplify,
    traces,
    trips,
    validation,
)
from ridestream.plans import tables
from ridestream.sources.lake import write_replacing_partitions
from ridestream.sources.storage import materialize, new_folder, shared_root

# Alert time used by the repeatable detector unless a caller supplies one.
DEFAULT_ALERT_TIME = "2026-01-01 00:00:00"
CLEAN_POINT_COLUMNS = [
    "event_id",
    "trip_id",
    "user_id",
    "driver_id",
    "event_ts",
    "lat",
    "lon",
    "status",
    "schema_version",
    "kafka_ts",
]


# ---- shared inputs -------------------------------------------------------


def parsed_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_geolocation(tables.geo_records(spark, data_dir))


def clean_points(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return validation.geo_clean_points(tables.geo_records(spark, data_dir), extra=extra)


def stored_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lifecycle events written once, for jobs that read them in several branches."""
    return materialize(spark, clean_events(spark, data_dir), "clean-events")


def stored_clean_points(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean points, or some of their columns, written once for jobs that read them in several branches."""
    return materialize(spark, validation.geo_clean_points(tables.geo_records(spark, data_dir), columns=columns), "clean-points")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.clean_lifecycle_events(tables.lifecycle_records(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_summary(clean_events(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence.clean_registry(tables.risk_zones(spark, data_dir))


# ---- detector ----------------------------------------------------------------


def detect_alerts_batch(spark: SparkSession, data_dir: str, threshold: float = 0.10, seed: int | None = None) -> DataFrame:
    """Random detector over the parsed GPS table."""
    return alerts.detect_alerts(parsed_geo(spark, data_dir), threshold, seed)


def repeatable_alerts(
    spark: SparkSession, data_dir: str, alert_time: str = DEFAULT_ALERT_TIME, threshold: float = 0.10, seed: int = 42
) -> DataFrame:
    """Hash-scored, replayable alerts over the parsed GPS table."""
    return alerts.repeatable_alerts(parsed_geo(spark, data_dir), alert_time, threshold, seed)


def alert_rate_per_trip(spark: SparkSession, data_dir: str, threshold: float = 0.10, seed: int = 42) -> DataFrame:
    """Per real trip: parsed records and repeatable alerts among them, in one aggregate."""
    from ridestream.functions.hashing import repeatable_score

    geo = parsed_geo(spark, data_dir).where(
        F.col("trip_id").isNotNull() & (F.col("trip_id") != PLACEHOLDER_TRIP_ID)
    )
    alert = F.col("event_id").isNotNull() & (repeatable_score(F.col("event_id"), seed) < threshold)
    agg = geo.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(alert, 1)).alias("alerts")
    )
    return agg.withColumn("alert_share", F.col("alerts") / F.col("records"))


def alert_trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable alerts with their trip's city, ride type, driver, outcome and in-ride flag."""
    al = repeatable_alerts(spark, data_dir).select("event_id", "source_event_id", "trip_id", "risk_score", "source_timestamp_utc")
    facts = summary(spark, data_dir).select(
        F.lit(True).alias("_real"), F.col("trip_id").alias("_k"), "city", "ride_type", "driver_id", "final_state",
        "started_ts", "completed_ts",
    )
    # Alerts that cannot match a trip (null or placeholder trip id, about a tenth
    # of all) join on their own alert id instead, so they do not share one key.
    real = F.col("trip_id").isNotNull() & (F.col("trip_id") != PLACEHOLDER_TRIP_ID)
    keyed = al.withColumns(
        {"_real": real, "_k": F.when(real, F.col("trip_id")).otherwise(F.col("event_id"))}
    )
    joined = keyed.join(facts, ["_real", "_k"], "left")
    t = parse_event_time(F.col("source_timestamp_utc"))
    in_ride = (
        F.when(t.between(F.col("started_ts"), F.col("completed_ts")), F.lit(True))
        .when(F.col("started_ts").isNotNull() & F.col("completed_ts").isNotNull() & t.isNotNull(), F.lit(False))
    )
    return joined.select(
        "event_id", "source_event_id", "trip_id", "risk_score", "city", "ride_type", "driver_id", "final_state",
        in_ride.alias("in_ride"),
    )


# ---- validation and clean tables ------------------------------------------------


def _verdicts_with_quarantine(spark: SparkSession, verdicts: DataFrame, name: str) -> DataFrame:
    """Write the verdicts once, quarantine the unusable records, return the verdict report."""
    path = new_folder(spark, name)
    verdicts.select("topic", "partition", "offset", "timestamp", "value", "event_id", "reason").write.parquet(path)
    stored = spark.read.parquet(path)
    validation.quarantine(stored).write.parquet(path + "-quarantine")
    return validation.verdict_report(stored)


_CHECKED = ["topic", "partition", "offset", "timestamp", "value", "event_id", "failure"]
_CHECKED_SLIM = ["topic", "partition", "offset", "timestamp", "event_id", "failure"]


def stored_checks(spark: SparkSession, checked: DataFrame, name: str, columns: list[str] = _CHECKED) -> DataFrame:
    """Record checks written once: the duplicate rule reads them twice (first arrivals, then the join back)."""
    return materialize(spark, checked.select(*columns), name)


def geo_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per GPS record; unusable records go to a quarantine table."""
    checked = stored_checks(spark, validation.geo_prechecks(tables.geo_records(spark, data_dir)), "geo-checks")
    return _verdicts_with_quarantine(spark, validation.with_verdict(checked), "geo-verdicts")


def lifecycle_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per lifecycle record; unusable records go to a quarantine table."""
    checked = stored_checks(spark, validation.lifecycle_prechecks(tables.lifecycle_records(spark, data_dir)), "lifecycle-checks")
    return _verdicts_with_quarantine(spark, validation.with_verdict(checked), "lifecycle-verdicts")


def geo_clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated GPS points, written as a table and read back."""
    path = new_folder(spark, "geo-clean-points")
    clean_points(spark, data_dir).select(*CLEAN_POINT_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def recover_points(spark: SparkSession, records: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add repairable GPS records to the clean points at ``table``; the others go to the new folder ``quarantine``.

    An event that the table already holds is not added again, so a second run adds nothing.
    """
    columns = [*validation.RECORD_COLUMNS, "failure"]
    failed = materialize(spark, validation.geo_prechecks(records).where(F.col("failure").isNotNull()).select(*columns), "failed-points")
    is_object = ~F.col("failure").isin("no_payload", "bad_json")
    checked = materialize(spark, validation.repaired_geo_checks(failed.where(is_object)), "repaired-points")
    known = spark.read.parquet(table).select("event_id")
    points = validation.clean_points_from(validation.first_arrivals(checked)).join(known, "event_id", "left_anti")
    recovered = materialize(spark, points.select(*CLEAN_POINT_COLUMNS), "recovered-points")
    recovered.write.mode("append").parquet(table)
    beyond_repair = checked.where(F.col("failure").isNotNull()).select(*columns).unionByName(failed.where(~is_object))
    beyond_repair.withColumnRenamed("failure", "reason").write.parquet(quarantine)
    return recovered


def geo_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS records with old field names or quoted coordinates, repaired and added to the clean points."""
    table = new_folder(spark, "geo-clean-points")
    clean_points(spark, data_dir).select(*CLEAN_POINT_COLUMNS).write.parquet(table)
    return recover_points(spark, tables.geo_records(spark, data_dir), table, f"{table}-quarantine")


def event_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed event time and lateness of every record of both topics."""
    geo = validation.event_times(tables.geo_records(spark, data_dir))
    life = validation.event_times(tables.lifecycle_records(spark, data_dir))
    return geo.unionByName(life)


def bad_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic, partition and verdict."""
    geo = validation.geo_prechecks(tables.geo_records(spark, data_dir)).select(*_CHECKED_SLIM)
    life = validation.lifecycle_prechecks(tables.lifecycle_records(spark, data_dir)).select(*_CHECKED_SLIM)
    checked = stored_checks(spark, geo.unionByName(life), "record-checks", _CHECKED_SLIM)
    return feeds.bad_record_summary(validation.with_verdict(checked).select("topic", "partition", "reason"))


def schema_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema versions and unexpected fields per topic."""
    geo = feeds.schema_version_drift(tables.geo_records(spark, data_dir), feeds.geo_schema_fields())
    life = feeds.schema_version_drift(tables.lifecycle_records(spark, data_dir), feeds.lifecycle_schema_fields())
    return geo.unionByName(life)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, per topic."""
    both = tables.geo_records(spark, data_dir).unionByName(tables.lifecycle_records(spark, data_dir))
    return feeds.duplicate_deliveries(both)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records and worst lateness per topic and event hour."""
    return feeds.late_arrival_report(event_time_normalize(spark, data_dir))


def partition_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes, bad records and worst lateness per topic partition and minute."""
    geo = validation.geo_prechecks(tables.geo_records(spark, data_dir))
    life = validation.lifecycle_prechecks(tables.lifecycle_records(spark, data_dir))
    cols = ["topic", "partition", "timestamp", "value", "failure", "event_ts"]
    return feeds.partition_throughput(geo.select(*cols).unionByName(life.select(*cols)))


# ---- lakes --------------------------------------------------------------------


def geo_events_lake_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Parsed GPS records in a folder partitioned by event date; reruns replace their dates."""
    path = path or new_folder(spark, "geo-events-lake")
    rows = parsed_geo(spark, data_dir).withColumn("event_date", F.to_date(parse_event_time(F.col("timestamp_utc"))))
    write_replacing_partitions(rows, path, "event_date")
    return spark.read.parquet(path).select(*GEO_EVENTS_COLUMNS, "event_date")


def lifecycle_events_lake_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Flattened lifecycle records in a folder partitioned by event date; reruns replace their dates."""
    path = path or new_folder(spark, "lifecycle-events-lake")
    rows = lifecycle_events(tables.lifecycle_records(spark, data_dir)).withColumn(
        "event_date", F.to_date(parse_event_time(F.col("timestamp_utc")))
    )
    write_replacing_partitions(rows, path, "event_date")
    return spark.read.parquet(path).select(*LIFECYCLE_EVENTS_COLUMNS, "event_date")


# ---- trips --------------------------------------------------------------------


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(spark, data_dir)


def trip_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_funnel_daily(summary(spark, data_dir))


def pickup_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.pickup_wait_times(summary(spark, data_dir))


def cancellation_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.cancellation_rate_by_city(summary(spark, data_dir))


def price_stats_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.price_stats_by_city(clean_events(spark, data_dir))


def hourly_demand_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.hourly_demand_by_city(clean_events(spark, data_dir))


def out_of_order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.out_of_order_lifecycle(clean_events(spark, data_dir))


def rider_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.rider_activity(summary(spark, data_dir))


def fare_revision_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.fare_revision_by_city(summary(spark, data_dir))


def driver_acceptance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.driver_acceptance_stats(summary(spark, data_dir))


def stale_open_trips(spark: SparkSession, data_dir: str, idle_hours: float = 2.0) -> DataFrame:
    events = stored_clean_events(spark, data_dir)
    return trips.stale_open_trips(events, trips.trip_summary(events), idle_hours)


def active_trips_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    events = stored_clean_events(spark, data_dir)
    return trips.active_trips_per_minute(events, trips.trip_summary(events))


def distinct_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_riders_approx(clean_events(spark, data_dir))


def riders_by_date_range(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct riders per city over any range of days, answered from stored daily summaries.

    Each day is a folder of its own at ``path``, so a new day is added without touching the others.
    """
    path = path or new_folder(spark, "daily-riders")
    write_replacing_partitions(approx.daily_rider_summaries(clean_events(spark, data_dir)), path, "day")
    return approx.riders_by_date_range(spark.read.schema("city string, requests bigint, riders binary, day date").parquet(path))


def revenue_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.revenue_with_subtotals(summary(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.price_quantiles_approx(summary(spark, data_dir))


def trip_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.trip_duration_quantiles_approx(summary(spark, data_dir))


# ---- GPS traces -----------------------------------------------------------------


def trip_gps_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.trip_gps_trace(clean_points(spark, data_dir))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.trip_distance(stored_clean_points(spark, data_dir))


def simplified_gps_traces(spark: SparkSession, data_dir: str, tolerance_m: float = 25.0) -> DataFrame:
    return simplify.simplified_gps_traces(spark, stored_clean_points(spark, data_dir, "event_id", "trip_id", "event_ts", "lat", "lon"), tolerance_m)


def speed_anomaly_points(spark: SparkSession, data_dir: str, max_kmh: float = 200.0) -> DataFrame:
    return traces.speed_anomaly_points(stored_clean_points(spark, data_dir), max_kmh)


def trip_gap_segments(spark: SparkSession, data_dir: str, max_gap_s: float = 60.0) -> DataFrame:
    return traces.trip_gap_segments(clean_points(spark, data_dir), max_gap_s)


def gps_outside_trip_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.gps_outside_trip_window(clean_points(spark, data_dir), summary(spark, data_dir))


def orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.orphan_trips(clean_points(spark, data_dir), clean_events(spark, data_dir))


def route_detour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    distances = traces.trip_distance(stored_clean_points(spark, data_dir))
    return trips.route_detour_ratio(distances, trips.request_events(clean_events(spark, data_dir)))


# ---- drivers ---------------------------------------------------------------------


def driver_latest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_latest_location(clean_points(spark, data_dir))


def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_daily_activity(clean_points(spark, data_dir), summary(spark, data_dir))


def driver_shift_sessions(spark: SparkSession, data_dir: str, max_gap_minutes: float = 30.0) -> DataFrame:
    return drivers.driver_shift_sessions(stored_clean_points(spark, data_dir), max_gap_minutes)


def top_drivers_by_points(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return drivers.top_drivers_by_points(clean_points(spark, data_dir), top)


def driver_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    served = drivers.served_trips(summary(spark, data_dir))
    return drivers.driver_overlapping_trips(materialize(spark, served, "served-trips"))


def nearest_free_drivers(spark: SparkSession, data_dir: str, drivers: int = 3) -> DataFrame:
    """The nearest drivers who were free at the moment of each ride request."""
    events = stored_clean_events(spark, data_dir)
    requests = events.where((F.col("event_type") == "REQUESTED") & ~validation.bad_coordinates(F.col("origin_lat"), F.col("origin_lon")))
    points = stored_clean_points(spark, data_dir, "event_id", "driver_id", "event_ts", "lat", "lon")
    return dispatch.nearest_free_drivers(spark, requests, points, trips.trip_summary(events), drivers)


def drivers_travelling_together(spark: SparkSession, data_dir: str, max_m: float = 500.0, min_minutes: int = 2) -> DataFrame:
    positions = stored_clean_points(spark, data_dir)
    return companions.drivers_travelling_together(positions, max_m, min_minutes)


# ---- grid ----------------------------------------------------------------------


def grid_heatmap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.grid_heatmap_hourly(clean_points(spark, data_dir))


def top_hot_cells(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    return grid.top_hot_cells(clean_points(spark, data_dir), top)


def traffic_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.traffic_speed_map(stored_clean_points(spark, data_dir))


def travel_time_to_hot_cells(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Driving time from every grid cell to each of the busiest ones."""
    points = stored_clean_points(spark, data_dir)
    return routing.travel_time_to_hot_cells(spark, points, grid.top_hot_cells(points, top))


def typical_routes(spark: SparkSession, data_dir: str, min_cells: int = 3, min_trips: int = 3) -> DataFrame:
    return routes.typical_routes(spark, clean_points(spark, data_dir), min_cells, min_trips)


# ---- zones -----------------------------------------------------------------------


def risk_zone_registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable zones; the unusable ones are written to a quarantine table with a reason."""
    registry = tables.risk_zones(spark, data_dir)
    geofence.registry_quarantine(registry).write.parquet(new_folder(spark, "risk-zone-quarantine"))
    return geofence.clean_registry(registry)


def geofence_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence.geofence_hits(clean_points(spark, data_dir), zones(spark, data_dir))


def geofence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed geofence alerts (batch form of the alert stream)."""
    pts = clean_points(spark, data_dir, extra=("timestamp_utc",))
    hits = geofence.geofence_hits(pts, zones(spark, data_dir), keep=("timestamp_utc", "user_id"))
    return geofence.zone_alerts(hits)


def zone_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = traces.point_sequence(stored_clean_points(spark, data_dir))
    hits = materialize(spark, geofence.geofence_hits(seq, zones(spark, data_dir), keep=("seq",)), "zone-hits")
    return geofence.zone_visits(hits).select("trip_id", "zone_id", "enter_ts", "exit_ts", "points")


def zone_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence.zone_dwell_time(zone_entry_exit(spark, data_dir))


def zone_exposure_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence.zone_exposure_by_driver(geofence_hits(spark, data_dir))


def alert_dedup_per_trip_zone(spark: SparkSession, data_dir: str, min_gap_minutes: float = 5.0) -> DataFrame:
    return geofence.dedup_alerts(geofence_hits(spark, data_dir), min_gap_minutes)


# ---- models ----------------------------------------------------------------------

LAST_DAY = "2026-03-08"


def _request_feature_split(spark: SparkSession, data_dir: str, day: str = LAST_DAY):
    events = stored_clean_events(spark, data_dir)
    feats = models.request_features(trips.trip_summary(events), trips.request_events(events))
    return trips.request_day_window(feats, day)


def cancellation_model(spark: SparkSession, data_dir: str, day: str = LAST_DAY) -> DataFrame:
    """Probability that each request of ``day`` ends cancelled, learned from earlier days."""
    train, score = _request_feature_split(spark, data_dir, day)
    return models.cancellation_model(train, score)


def trip_duration_model(spark: SparkSession, data_dir: str, day: str = LAST_DAY) -> DataFrame:
    """Predicted ride seconds for the completed rides requested on ``day``."""
    train, score = _request_feature_split(spark, data_dir, day)
    score = score.where(F.col("started_ts").isNotNull() & F.col("completed_ts").isNotNull())
    return models.trip_duration_model(train, score)


def demand_forecast_hourly(spark: SparkSession, data_dir: str, day: str = LAST_DAY) -> DataFrame:
    """Expected ride requests per city and hour of ``day``, learned from earlier days."""
    past = demand.past_demand(trips.hourly_demand_by_city(clean_events(spark, data_dir)), day)
    return demand.demand_forecast_hourly(materialize(spark, past, "past-demand"), day)


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 5, iterations: int = 10) -> DataFrame:
    """k-means hotspots of clean request origins per city."""
    shared_root(spark)
    req = clean_events(spark, data_dir).where(F.col("event_type") == "REQUESTED")
    origins = req.select("city", F.col("origin_lat").alias("lat"), F.col("origin_lon").alias("lon"), "event_id")
    return clusters.pickup_hotspots(origins, k, iterations)


def payment_fraud_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments checked against their driver's GPS points; one without a place or a driver is flagged."""
    paid = tables.load(spark, data_dir, "payments").dropDuplicates(["payment_id"])
    return fraud.payments_off_route(paid.replace(float("nan"), None, ["lat", "lon"]), clean_points(spark, data_dir))


def payment_trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_trip_reconciliation(tables.load(spark, data_dir, "payments"), summary(spark, data_dir))
