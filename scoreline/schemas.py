"""Explicit schemas of the input tables, so no job pays for schema inference."""

from pyspark.sql import types as T

ATHLETES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("height_m", T.DoubleType()),
    T.StructField("weight_kg", T.IntegerType()),
    T.StructField("sport", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("num_followers", T.IntegerType()),
    T.StructField("num_articles", T.IntegerType()),
    T.StructField("personal_best", T.DoubleType()),
    T.StructField("event", T.StringType()),
    T.StructField("coach_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# One Games' entry list as a CSV file with a header; the year comes from the caller.
ATHLETES_YEARLY_CSV = T.StructType([f for f in ATHLETES.fields if f.name != "year"])

MEDALS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sport", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("medal", T.StringType()),
])

COACHES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sport", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("years_of_experience", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("contract_id", T.StringType()),
    T.StructField("certification_committee", T.StringType()),
])

# Both event logs share one layout: collector line number, receive time, raw text.
EVENT_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "athletes": ATHLETES,
    "medals": MEDALS,
    "coaches": COACHES,
    "coding_log": EVENT_LOG,
    "social_log": EVENT_LOG,
}
