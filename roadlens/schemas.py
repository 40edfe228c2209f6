"""Column names and schemas of the exports, the feed and the readings topic."""

from __future__ import annotations

from pyspark.sql import types as T

CRASH_KEY = "crash_record_id"

# The 41 crash export columns, in export order.
CRASH_COLUMNS = [
    "crash_record_id", "rd_no", "crash_date_est_i", "crash_date", "posted_speed_limit",
    "traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type",
    "trafficway_type", "lane_cnt", "alignment", "roadway_surface_cond", "road_defect",
    "report_type", "crash_type", "intersection_related_i", "not_right_of_way_i",
    "hit_and_run_i", "damage", "date_police_notified", "prim_contributory_cause",
    "sec_contributory_cause", "street_no", "street_direction", "street_name",
    "beat_of_occurrence", "photos_taken_i", "statements_taken_i", "work_zone_i", "num_units",
    "most_severe_injury", "injuries_total", "injuries_fatal", "injuries_incapacitating",
    "crash_hour", "crash_day_of_week", "crash_month", "latitude", "longitude", "location",
]

# The case number column, counted by the null budget and then dropped.
CASE_NUMBER = "rd_no"

# The seven person columns the reports use.
PEOPLE_KEPT = ["person_id", "person_type", "crash_record_id", "sex", "age",
               "physical_condition", "cell_phone_use"]

# The four vehicle columns the reports use.
VEHICLES_KEPT = ["crash_record_id", "make", "model", "vehicle_id"]

REGION_COLUMNS = ["the_geom", "objectid", "region_nam"]

# Columns later jobs name; landing fails when an export lacks one of them.
REQUIRED_COLUMNS = {
    "crashes": CRASH_COLUMNS,
    "people": PEOPLE_KEPT,
    "vehicles": [*VEHICLES_KEPT, "crash_unit_id", "vehicle_year", "crash_date"],
    "regions": REGION_COLUMNS,
}

# The 13 declared fields of a segment reading, all text. Other fields a reading
# carries (such as _direction) are undeclared: decoding ignores them and
# forwarding keeps them.
SEGMENT_FIELDS = [
    "segmentid", "street", "_fromst", "_tost", "_length", "_strheading", "_comments",
    "start_lon", "_lif_lat", "_lit_lon", "_lit_lat", "_traffic", "_last_updt",
]
# Fields of a reading carried as text after decoding.
SEGMENT_TEXT_FIELDS = ["segmentid", "street", "_fromst", "_tost", "_strheading", "_comments"]
SEGMENT_DOUBLE_FIELDS = ["_length", "start_lon", "_lif_lat", "_lit_lon", "_lit_lat"]


SEGMENT_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in SEGMENT_FIELDS])

# Records as a topic reader yields them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamptype", T.IntegerType()),
])

# Landed snapshot files: path, landing instant, body text.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REGIONS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REGION_COLUMNS])
