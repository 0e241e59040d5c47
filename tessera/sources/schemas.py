"""Declared schemas of the parts-sourcing tables.

Readers pass these to Spark instead of inferring, so a file with a drifted type
fails at read time rather than producing silently different results, and a
streaming source (which cannot infer) gets the same schema as a batch read.
"""

from pyspark.sql import types as T

_TS = T.TimestampNTZType()

PROCESS_LIST = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("process", T.StringType()),
    T.StructField("family", T.StringType()),
])

COUNTRY_LIST = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("area", T.StringType()),
])

BAND_ORDER = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("age_band", T.StringType()),
])

ORIGIN = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("line", T.IntegerType()),
])

PART_TEXTS = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("part_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("written_at", _TS),
    T.StructField("loaded_at", _TS),
    T.StructField("origin", ORIGIN),
])

QUOTE_SHEET = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("part_id", T.LongType()),
    T.StructField("part_number", T.StringType()),
    T.StructField("supplier_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("unit_cost", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("lead_time_days", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", _TS),
])

COST_SERIES = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("measured_at", _TS),
])

POLL_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("respondent_id", T.LongType()),
    T.StructField("answer", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("submitted_at", _TS),
    T.StructField("received_at", _TS),
])

SCHEMAS = {
    "process_list": PROCESS_LIST,
    "country_list": COUNTRY_LIST,
    "band_order": BAND_ORDER,
    "part_texts": PART_TEXTS,
    "quote_sheet": QUOTE_SHEET,
    "cost_series": COST_SERIES,
    "poll_responses": POLL_RESPONSES,
}
