"""Batch jobs over a data folder: row enrichment, schema work, reports, sketches.

Each job takes the session and the folder holding the tables and returns the
result frame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import drift, enrich, messages, reports, reshape, sketches, timelines
from ridelake.plans.data import TRIP_TOPICS, TripData
from ridelake.schema import TRIP_SCHEMA, conform
from ridelake.workspace import new_work_dir


def scan_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table with the 24 declared columns and types."""
    return TripData(spark, folder).trips()


def add_calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with weekday, day and hour of pickup and dropoff."""
    return enrich.calendar_trips(TripData(spark, folder).trips())


def trip_duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with their duration in fractional minutes."""
    return enrich.with_trip_minutes(TripData(spark, folder).trips())


def trip_speed_mph(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with their average speed in miles per hour."""
    return enrich.with_trip_speed(TripData(spark, folder).trips())


def join_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a known pickup zone, with the zone's details."""
    data = TripData(spark, folder)
    return enrich.trips_with_pickup_zone(data.trips(), data.zones())


def join_license_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a known license code, with the company name."""
    data = TripData(spark, folder)
    return enrich.trips_with_license(data.trips(), data.licenses())


def unmatched_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose pickup or dropoff zone is null or unknown."""
    data = TripData(spark, folder)
    return enrich.unmatched_zone_trips(data.trips(), data.zones())


def limit_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty trips, in no particular order."""
    return reshape.take(TripData(spark, folder).trips(), 20)


def dedupe_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trip rows (retried appends removed)."""
    return reshape.dedupe_rows(TripData(spark, folder).trips())


def rename_legacy_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy trips with the six legacy names replaced by declared ones."""
    return reshape.rename_legacy_columns(TripData(spark, folder).legacy())


def conform_to_trip_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy trips in the declared names, order and types."""
    return conform(reshape.rename_legacy_columns(TripData(spark, folder).legacy()), TRIP_SCHEMA)


def union_trips_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and legacy trips stacked by column name."""
    data = TripData(spark, folder)
    return reshape.union_trips_by_name([data.trips(), reshape.rename_legacy_columns(data.legacy())])


def filter_null_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records whose value is not null."""
    return messages.drop_null_payloads(TripData(spark, folder).messages())


def _trip_topic_payloads(data: TripData) -> DataFrame:
    return messages.drop_null_payloads(messages.on_topics(data.messages(), TRIP_TOPICS))


def decode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Object-layout trip messages decoded into the 24 fields."""
    return messages.decode_records(_trip_topic_payloads(TripData(spark, folder)), layout="object")


def decode_positional_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Array-layout trip messages decoded into the 24 fields."""
    return messages.decode_records(_trip_topic_payloads(TripData(spark, folder)), layout="positional")


def decode_json_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-topic payloads decoded by their own layout (object or positional)."""
    return messages.decode_records(_trip_topic_payloads(TripData(spark, folder)), layout="any")


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.dedupe_redelivered(_trip_topic_payloads(TripData(spark, folder)))


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which keys do trip messages really carry, with which kinds of values, and which declared fields never come?"""
    return drift.schema_drift(messages.on_topics(TripData(spark, folder).messages(), TRIP_TOPICS))


def message_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records per topic by validity class and layout."""
    return messages.validation_report(TripData(spark, folder).messages())


def unmatched_license_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per license code the company lookup does not know."""
    data = TripData(spark, folder)
    return reports.unmatched_license_trips(data.trips(), data.licenses())


def zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and dropoffs for every zone of the lookup."""
    data = TripData(spark, folder)
    return reports.zone_activity(data.trips(), data.zones())


def trips_by_zone_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean miles and mean minutes per pickup and dropoff zone pair."""
    return reports.trips_by_zone_pair(TripData(spark, folder).trips())


def trips_by_borough_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup borough and pickup hour."""
    data = TripData(spark, folder)
    return reports.trips_by_borough_hour(data.trips(), data.zones())


def fare_totals_by_license(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of every money column per license code."""
    return reports.fare_totals_by_license(TripData(spark, folder).trips())


def driver_pay_share_by_license(spark: SparkSession, folder: str) -> DataFrame:
    """Driver pay over passenger fare per license code."""
    return reports.driver_pay_share_by_license(TripData(spark, folder).trips())


def daily_trips_by_license(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and tips per license code and pickup date."""
    return reports.daily_trips_by_license(TripData(spark, folder).trips())


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup weekday and hour."""
    return reports.weekday_hour_demand(TripData(spark, folder).trips())


def airport_trips_by_license_day(spark: SparkSession, folder: str) -> DataFrame:
    """Airport trips and fees per license code and pickup date."""
    return reports.airport_trips_by_license_day(TripData(spark, folder).trips())


def shared_ride_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-ride requests, matches and match rate per license code."""
    return reports.shared_ride_match_rate(TripData(spark, folder).trips())


def wav_request_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Wheelchair-accessible requests, matches and paratransit trips per code."""
    return reports.wav_request_match_rate(TripData(spark, folder).trips())


def pickup_wait_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Request-to-pickup waits per pickup zone."""
    return reports.pickup_wait_by_zone(TripData(spark, folder).trips())


def trips_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, distinct pickup zones and hand-offs per dispatching base."""
    return reports.trips_by_base(TripData(spark, folder).trips())


def top_pickup_zones_per_license(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones of each license code."""
    return reports.top_pickup_zones_per_license(TripData(spark, folder).trips())


def hourly_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's hourly rank and its change from the hour before."""
    return reports.hourly_rank_change(TripData(spark, folder).trips())


def trip_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, non-nulls and distinct values per declared column."""
    return reports.trip_null_profile(TripData(spark, folder).trips())


def borough_zone_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone, per borough and overall."""
    data = TripData(spark, folder)
    return reports.borough_zone_rollup(data.trips(), data.zones())


def license_hour_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per license code with one column per dropoff hour."""
    return reports.license_hour_pivot(TripData(spark, folder).trips())


def cumulative_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips per license code with a running total."""
    return reports.cumulative_daily_trips(TripData(spark, folder).trips())


def base_dispatch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest gap between requests of each dispatching base."""
    return reports.base_dispatch_gaps(TripData(spark, folder).trips())


def idle_time_before_request(spark: SparkSession, folder: str) -> DataFrame:
    """How long before each request did its base last finish a trip, and in which zone?"""
    return timelines.idle_time_before_request(TripData(spark, folder).trips())


def waiting_riders_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """How long do riders wait, depending on how many already wait in the zone?"""
    return timelines.waiting_riders_by_zone(TripData(spark, folder).trips())


def trip_duration_percentiles_by_license(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duration percentiles per license code."""
    return reports.trip_duration_percentiles_by_license(TripData(spark, folder).trips())


def approx_distinct_bases_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct dispatching bases per pickup zone."""
    return sketches.approx_distinct_bases_per_zone(TripData(spark, folder).trips())


def distinct_bases_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different bases serving each zone over the last day, week and four weeks, from stored daily summaries."""
    stored = f"{new_work_dir(spark, 'summaries')}/daily_bases"
    sketches.daily_base_summaries(TripData(spark, folder).trips()).write.parquet(stored)
    return sketches.distinct_bases_by_period(spark.read.parquet(stored))


def approx_fare_quantiles_by_license(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fare quantiles per license code."""
    return sketches.approx_fare_quantiles_by_license(TripData(spark, folder).trips())


def approx_median_trip_time_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median duration per pickup zone."""
    return sketches.approx_median_trip_time_by_zone(TripData(spark, folder).trips())


def approx_frequent_zone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Zone pairs carrying at least half a percent of all trips."""
    return sketches.frequent_zone_pairs(TripData(spark, folder).trips())


def sample_trips_by_license(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent random sample of trips."""
    return sketches.sample_trips(TripData(spark, folder).trips())


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How many cars does each company need on the road on each date?"""
    return reports.peak_trips_in_progress(TripData(spark, folder).trips())


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips between two zones could have shared a car?"""
    return reports.shared_ride_potential(TripData(spark, folder).trips())
