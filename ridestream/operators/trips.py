"""Trip facts from clean lifecycle events, and the analytics built on them.

``trip_summary`` folds a trip's events into one row with one hash aggregate
keyed by trip id (partial aggregation runs map-side), so arrival order and
micro-batch splits do not matter. Every other function here is a further
aggregate or join over that summary.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.event_time import seconds_between
from ridestream.functions.geo import haversine_km
from ridestream.functions.schemas import EVENT_TYPES


def stage_rank(event_type: Column) -> Column:
    """Position of an event type in stage order, used to break event-time ties (later stages win)."""
    ranks = F.create_map(*[x for i, t in enumerate(EVENT_TYPES) for x in (F.lit(t), F.lit(i))])
    return F.coalesce(ranks[event_type], F.lit(-1))


def _earliest(value: Column, order: Column, where: Column | None = None) -> Column:
    key = order if where is None else F.when(where, order)
    return F.min_by(value, key)


def _latest(value: Column, order: Column, where: Column | None = None) -> Column:
    key = order if where is None else F.when(where, order)
    return F.max_by(value, key)


def trip_summary(clean_events: DataFrame) -> DataFrame:
    """One row per trip: stage times, final state, driver, city, ride type and prices."""
    et = F.col("event_type")
    by_time = F.struct("event_ts", "event_id")

    def first_ts(kind: str) -> Column:
        return F.min(F.when(et == kind, F.col("event_ts"))).alias(f"{kind.lower()}_ts")

    agg = clean_events.groupBy("trip_id").agg(
        _earliest(F.col("user_id"), by_time, F.col("user_id").isNotNull()).alias("user_id"),
        _earliest(F.col("driver_id"), by_time, et == "ACCEPTED").alias("driver_id"),
        _earliest(F.col("city"), by_time, F.col("city").isNotNull()).alias("city"),
        _earliest(F.upper(F.trim("ride_type")), by_time, F.col("ride_type").isNotNull()).alias("ride_type"),
        first_ts("REQUESTED").alias("requested_ts"),
        first_ts("ACCEPTED").alias("accepted_ts"),
        first_ts("STARTED").alias("started_ts"),
        first_ts("COMPLETED").alias("completed_ts"),
        first_ts("CANCELLED").alias("cancelled_ts"),
        _earliest(F.col("estimated_price"), by_time, et == "REQUESTED").alias("quoted_price"),
        _latest(F.col("estimated_price"), by_time, et == "COMPLETED").alias("final_price"),
        _earliest(F.col("currency"), by_time, F.col("currency").isNotNull()).alias("currency"),
    )
    final_state = (
        F.when(F.col("completed_ts").isNotNull(), F.lit("COMPLETED"))
        .when(F.col("cancelled_ts").isNotNull(), F.lit("CANCELLED"))
        .otherwise(F.lit("OPEN"))
    )
    return agg.select(
        "trip_id",
        "user_id",
        "driver_id",
        "city",
        "ride_type",
        "requested_ts",
        "accepted_ts",
        "started_ts",
        "completed_ts",
        "cancelled_ts",
        final_state.alias("final_state"),
        "quoted_price",
        "final_price",
        "currency",
    )


def request_events(clean_events: DataFrame) -> DataFrame:
    """Each trip's earliest clean REQUESTED event (by event time, then event id)."""
    req = clean_events.where(F.col("event_type") == "REQUESTED")
    fields = [
        "event_id",
        "event_ts",
        "user_id",
        "city",
        "ride_type",
        "estimated_price",
        "currency",
        "origin_lat",
        "origin_lon",
        "destination_lat",
        "destination_lon",
    ]
    first = req.groupBy("trip_id").agg(F.min_by(F.struct(*fields), F.struct("event_ts", "event_id")).alias("r"))
    return first.select("trip_id", *[F.col(f"r.{f}").alias(f) for f in fields]).withColumn(
        "ride_type", F.upper(F.trim("ride_type"))
    )


def trip_funnel_daily(summary: DataFrame) -> DataFrame:
    """Per request date and city: trips requested, accepted, started, completed and cancelled."""
    requested = summary.where(F.col("requested_ts").isNotNull())
    return requested.groupBy(F.to_date("requested_ts").alias("request_date"), "city").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count("accepted_ts").alias("accepted"),
        F.count("started_ts").alias("started"),
        F.count("completed_ts").alias("completed"),
        F.count("cancelled_ts").alias("cancelled"),
    )


def pickup_wait_times(summary: DataFrame) -> DataFrame:
    """Seconds from request to acceptance, and from acceptance to pickup."""
    s = summary.where(F.col("requested_ts").isNotNull() & F.col("accepted_ts").isNotNull())
    return s.select(
        "trip_id",
        "city",
        "ride_type",
        seconds_between(F.col("accepted_ts"), F.col("requested_ts")).alias("wait_accept_s"),
        seconds_between(F.col("started_ts"), F.col("accepted_ts")).alias("wait_pickup_s"),
    )


def cancellation_rate_by_city(summary: DataFrame) -> DataFrame:
    """Share of finished trips that were cancelled, per city and ride type."""
    done = summary.where(F.col("final_state") != "OPEN")
    agg = done.groupBy("city", "ride_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("final_state") == "CANCELLED", 1)).alias("cancelled"),
    )
    return agg.withColumn("cancel_rate", F.col("cancelled") / F.col("trips"))


def finite_positive(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (col > 0) & (col < F.lit(float("inf")))


def price_stats_by_city(clean_events: DataFrame) -> DataFrame:
    """Quoted fare statistics per clean city and currency, over REQUESTED events."""
    quotes = clean_events.where((F.col("event_type") == "REQUESTED") & finite_positive(F.col("estimated_price")))
    return quotes.groupBy("city", "currency").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("estimated_price").alias("avg_price"),
        F.min("estimated_price").alias("min_price"),
        F.max("estimated_price").alias("max_price"),
    )


def hourly_demand_by_city(clean_events: DataFrame) -> DataFrame:
    """Ride requests and distinct riders per clean city and UTC hour."""
    req = clean_events.where(F.col("event_type") == "REQUESTED")
    return req.groupBy("city", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id").alias("riders"),
    )


def out_of_order_lifecycle(clean_events: DataFrame) -> DataFrame:
    """Trips whose events arrived in a different order than they happened.

    A trip's few events are sorted by arrival in an array, and inversions
    (earlier arrival with a strictly later event time) are counted in place.
    """
    per_trip = clean_events.groupBy("trip_id").agg(
        F.array_sort(F.collect_list(F.struct("kafka_ts", "partition", "offset", "event_ts"))).alias("arr")
    )
    n = F.size("arr")

    def later_before(acc: Column, i: Column) -> Column:
        current = F.get(F.col("arr"), i)["event_ts"]
        before = F.slice(F.col("arr"), F.lit(1), i)
        return acc + F.size(F.filter(before, lambda x: x["event_ts"] > current)).cast("bigint")

    counted = per_trip.select(
        "trip_id",
        n.cast("bigint").alias("events"),
        F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0).cast("bigint"), later_before).alias("inversions"),
    )
    return counted.where(F.col("inversions") > 0)


def rider_activity(summary: DataFrame) -> DataFrame:
    """Per rider: requests, outcomes, spend, first and last request, distinct cities."""
    s = summary.where(F.col("user_id").isNotNull() & F.col("requested_ts").isNotNull())
    paid = (F.col("final_state") == "COMPLETED") & finite_positive(F.col("final_price"))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("final_state") == "COMPLETED", 1)).alias("completed"),
        F.count(F.when(F.col("final_state") == "CANCELLED", 1)).alias("cancelled"),
        F.min("requested_ts").alias("first_request"),
        F.max("requested_ts").alias("last_request"),
        F.coalesce(F.sum(F.when(paid, F.col("final_price"))), F.lit(0.0)).alias("spend"),
        F.count_distinct("city").alias("cities"),
    )


def fare_revision_by_city(summary: DataFrame) -> DataFrame:
    """Final over quoted fare per city and ride type, for completed trips with sane prices."""
    s = summary.where(
        (F.col("final_state") == "COMPLETED")
        & finite_positive(F.col("quoted_price"))
        & finite_positive(F.col("final_price"))
    ).withColumn("ratio", F.col("final_price") / F.col("quoted_price"))
    return s.groupBy("city", "ride_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("ratio").alias("avg_ratio"),
        F.max("ratio").alias("max_ratio"),
        F.count(F.when(F.col("ratio") > 1, 1)).alias("raised"),
    )


def driver_acceptance_stats(summary: DataFrame) -> DataFrame:
    """Per driver: accepted trips, their outcomes and completion rate."""
    s = summary.where(F.col("driver_id").isNotNull() & F.col("accepted_ts").isNotNull())
    agg = s.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(F.col("final_state") == "COMPLETED", 1)).alias("completed"),
        F.count(F.when(F.col("final_state") == "CANCELLED", 1)).alias("cancelled"),
        F.min("accepted_ts").alias("first_accept"),
        F.max("accepted_ts").alias("last_accept"),
    )
    return agg.select(
        "driver_id",
        "accepted",
        "completed",
        "cancelled",
        (F.col("completed") / F.col("accepted")).alias("completion_rate"),
        "first_accept",
        "last_accept",
    )


def latest_event_time(clean_events: DataFrame) -> Column:
    """The greatest clean event time, as a scalar subquery."""
    return clean_events.select(F.max("event_ts")).scalar()


def stale_open_trips(clean_events: DataFrame, summary: DataFrame, idle_hours: float = 2.0) -> DataFrame:
    """Open trips whose latest event is at least ``idle_hours`` before the newest event seen."""
    newest = latest_event_time(clean_events)
    order = F.struct("event_ts", stage_rank(F.col("event_type")), "event_id")
    last = clean_events.groupBy("trip_id").agg(
        F.max_by(F.struct("event_type", "event_ts"), order).alias("last"),
        F.count_distinct("event_id").alias("events"),
    )
    open_trips = summary.where(F.col("final_state") == "OPEN").select("trip_id")
    stale = last.join(open_trips, "trip_id").where(
        F.col("last.event_ts") <= newest - F.make_dt_interval(secs=F.lit(idle_hours * 3600.0))
    )
    return stale.select(
        "trip_id",
        F.col("last.event_type").alias("last_event_type"),
        F.col("last.event_ts").alias("last_event_ts"),
        "events",
    )


def active_trips_per_minute(clean_events: DataFrame, summary: DataFrame) -> DataFrame:
    """Rides in progress per city and UTC minute (started <= minute < end).

    A ride counts +1 in its first minute and -1 in the minute after its last,
    and a running sum per city gives the rides between changes. Only minutes
    from one change to the next are filled in, so the rows that are made
    follow the result, not the length of rides; open rides end at the newest
    event time seen.
    """
    newest = latest_event_time(clean_events)
    started = summary.where(F.col("started_ts").isNotNull())
    end = F.coalesce(F.col("completed_ts"), F.col("cancelled_ts"), newest)
    minute = F.expr("INTERVAL 1 MINUTE")

    def next_minute(time: Column) -> Column:
        whole = F.date_trunc("minute", time)
        return F.when(whole < time, whole + minute).otherwise(whole)

    spans = started.select("city", next_minute(F.col("started_ts")).alias("first"), next_minute(end).alias("after")).where("first < after")
    change = F.explode(F.array(F.struct(F.col("first").alias("minute"), F.lit(1).alias("rides")), F.struct(F.col("after").alias("minute"), F.lit(-1).alias("rides"))))
    changes = spans.select("city", change.alias("c")).groupBy("city", F.col("c.minute").alias("minute")).agg(F.sum("c.rides").alias("rides"))
    in_order = Window.partitionBy("city").orderBy("minute")
    levels = changes.select("city", "minute", F.sum("rides").over(in_order).alias("active_trips"), F.lead("minute").over(in_order).alias("until"))
    filled = F.explode(F.sequence(F.col("minute"), F.col("until") - minute, minute)).alias("minute")
    return levels.where("active_trips > 0").select("city", filled, "active_trips")


def route_detour_ratio(distances: DataFrame, requests: DataFrame) -> DataFrame:
    """Driven ride distance over the straight origin-destination distance."""
    req = requests.where(
        F.col("origin_lat").isNotNull()
        & F.col("origin_lon").isNotNull()
        & F.col("destination_lat").isNotNull()
        & F.col("destination_lon").isNotNull()
    ).select(
        "trip_id",
        haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("destination_lat"), F.col("destination_lon")).alias(
            "straight_km"
        ),
    )
    joined = distances.select("trip_id", "ride_km").join(req, "trip_id")
    return joined.select(
        "trip_id",
        "straight_km",
        "ride_km",
        F.when(F.col("straight_km") != 0, F.col("ride_km") / F.col("straight_km")).alias("detour_ratio"),
    )


def request_day_window(summary: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """Split trips into those requested before ``day`` (UTC) and those requested on it."""
    start = F.to_timestamp(F.lit(day))
    end = start + F.expr("INTERVAL 1 DAY")
    before = summary.where(F.col("requested_ts") < start)
    on_day = summary.where((F.col("requested_ts") >= start) & (F.col("requested_ts") < end))
    return before, on_day


def rank_within(df: DataFrame, part: list[str], order: list[Column], limit: int) -> DataFrame:
    """Top ``limit`` rows per group by ``order``; the rank filter is pushed before the shuffle."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def revenue_with_subtotals(summary: DataFrame) -> DataFrame:
    """Rides and revenue per currency at every level of detail, from city, ride type and day down to the total.

    ``level`` names the columns that a row is split by. Rides are added up at
    the finest level first, so the levels above copy groups, not trips.
    """
    paid = summary.where((F.col("final_state") == "COMPLETED") & (F.col("final_price") > 0) & (F.col("final_price") < float("inf")))
    split = ["city", "ride_type", "ride_date"]
    finest = paid.groupBy("currency", "city", "ride_type", F.to_date("completed_ts").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("final_price").alias("revenue")
    )
    levels = [["currency", *chosen] for size in range(len(split) + 1) for chosen in combinations(split, size)]
    named = F.concat_ws(",", *(F.when(F.grouping(column) == 0, column) for column in split))
    every = finest.groupingSets(levels, "currency", *split).agg(F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"), named.alias("named"))
    return every.select(F.when(F.col("named") == "", "total").otherwise(F.col("named")).alias("level"), "currency", *split, "rides", "revenue")
