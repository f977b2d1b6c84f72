"""Feed-quality monitoring: verdict counts, schema drift, redelivery, lateness, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.records import parsed_once, payload_keys, payload_text
from ridestream.functions.schemas import GEOLOCATION_FIELDS, LIFECYCLE_FIELDS


def bad_record_summary(verdicts: DataFrame) -> DataFrame:
    """Records per topic, partition and verdict (``ok`` included)."""
    return verdicts.groupBy("topic", "partition", "reason").agg(F.count(F.lit(1)).alias("records"))


def schema_version_drift(records: DataFrame, fixed_fields: list[str]) -> DataFrame:
    """Per topic and schema version: records, and top-level fields outside the fixed schema."""
    keyed = records.select(
        "topic",
        payload_keys("value").alias("keys"),
        F.from_json(payload_text("value"), "schema_version string").alias("_p"),
    ).where(F.col("keys").isNotNull())
    extra = F.array_except("keys", F.array(*[F.lit(f) for f in fixed_fields]))
    per_record = keyed.select("topic", F.col("_p.schema_version").alias("schema_version"), extra.alias("extra"))
    # A null field stands for the record itself; each field name reaches the second aggregate once.
    fields = per_record.select("topic", "schema_version", F.explode(F.concat(F.array(F.lit(None).cast("string")), "extra")).alias("field"))
    counts = fields.groupBy("topic", "schema_version", "field").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("topic", "schema_version").agg(
        F.max(F.when(F.col("field").isNull(), F.col("n"))).alias("records"), F.array_sort(F.collect_list("field")).alias("extra_fields")
    )


def geo_schema_fields() -> list[str]:
    return list(GEOLOCATION_FIELDS)


def lifecycle_schema_fields() -> list[str]:
    return list(LIFECYCLE_FIELDS)


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Event ids delivered more than once on a topic, with copies, payload variants and time span."""
    ids = parsed_once(
        records,
        [
            F.col("topic"),
            F.from_json(payload_text("value"), "event_id string")["event_id"].alias("event_id"),
            F.sha2("value", 256).alias("_digest"),
            F.col("timestamp"),
        ],
    ).where(F.col("event_id").isNotNull())
    agg = ids.groupBy("topic", "event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_digest").alias("distinct_payloads"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.where(F.col("copies") > 1)


def late_arrival_report(event_times: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per topic and event hour: records, records over ``late_after_s`` late, worst lateness."""
    timed = event_times.where(F.col("event_ts").isNotNull())
    return timed.groupBy("topic", F.date_trunc("hour", "event_ts").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness_s") > late_after_s, 1)).alias("late_records"),
        F.max("lateness_s").alias("max_lateness_s"),
    )


def partition_throughput(checked: DataFrame) -> DataFrame:
    """Per topic partition and broker minute: records, bytes, bad records and worst lateness.

    ``checked`` rows carry ``failure`` (first failed check) and ``event_ts``;
    redelivered copies are not bad records, so no duplicate window is needed.
    """
    lateness = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / 1_000_000.0
    return checked.groupBy("topic", "partition", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        F.count(F.when(F.col("failure").isNotNull(), 1)).alias("bad_records"),
        F.max(lateness).alias("max_lateness_s"),
    )


def copies_that_differ(topic: DataFrame, archive: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` that the two hold in different numbers, with ``topic_copies`` and ``archive_copies``.

    Nulls equal nulls and NaN equals NaN. Copies are counted before the shuffle, so very frequent rows are no burden.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = topic.select(*columns, one.alias("t"), none.alias("a")).unionByName(archive.select(*columns, none.alias("t"), one.alias("a")))
    counts = both.groupBy(*columns).agg(F.sum("t").alias("topic_copies"), F.sum("a").alias("archive_copies"))
    return counts.where("topic_copies <> archive_copies")
