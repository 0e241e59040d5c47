"""Code, number and word-chunk extraction over free-text part records.

A record (``text_id``) can be loaded more than once; the copies are identical rows
and every report counts a record once.  Two de-duplication orders are used,
whichever moves fewer bytes through the shuffle:

* sparse patterns (codes, phone numbers, digit pairs): extract first, then
  de-duplicate the match rows.  Matches are a small fraction of the text, so
  only they are shuffled.
* dense patterns (word chunks, all presets at once): de-duplicate the records
  first; their match rows would outweigh the text.

Both are hash aggregates with map-side combining, so a record copied a million
times costs one row per task before the shuffle, not a million.
Counts "per record" use distinct counts on ``text_id``, which copies cannot
inflate, and earliest/latest values use min/max, which copies cannot change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import BLANKS_AND_NEWLINES, blank_placeholder, trim_blanks
from tessera.functions.patterns import DENSE_PRESETS, PRESETS, contains_match, matches
from tessera.operators.extract import extract_matches, extract_presets
from tessera.operators.shares import category_share, drilldown_share
from tessera.sources.snapshots import path_exists
from tessera.sources.tables import read_table, table_path, write_table

# Relative standard error asked of the distinct-count sketch (HyperLogLog++).
# 0.02 gives 4096 registers, a standard error near 1.6%, so an estimate is within
# 5% of the truth in well over 99% of runs, at a fixed few kilobytes per task.
SKETCH_RSD = 0.02
TOP_CODES = 20
# A record loaded more than this long after it was written counts as a late load.
LATE_AFTER = timedelta(days=1)


def unique_records(texts: DataFrame, cols: Sequence[str] = ("text_id", "part_id", "text")) -> DataFrame:
    """One row per record: copies are identical, so a distinct over ``cols`` suffices."""
    return texts.select(*cols).distinct()


def unique_matches(texts: DataFrame, preset: str,
                   keys: Sequence[str] = ("text_id", "part_id")) -> DataFrame:
    """``keys..., pos, token`` for one preset, each record counted once.

    ``keys`` must include ``text_id`` and only columns equal across copies.
    """
    keys = list(keys)
    if preset in DENSE_PRESETS:
        return extract_matches(unique_records(texts, [*keys, "text"]), keys, "text", preset)
    return extract_matches(texts.select(*keys, "text"), keys, "text", preset).distinct()


def preset_matches_of(texts: DataFrame, preset: str) -> DataFrame:
    """``text_id, part_id, pos, token``: every match of ``preset``, per record."""
    return unique_matches(texts, preset).select("text_id", "part_id", "pos", "token")


def blanked_texts_of(texts: DataFrame) -> DataFrame:
    """``text_id, part_id, text`` for every input row, placeholder texts made empty."""
    return texts.select("text_id", "part_id", blank_placeholder("text").alias("text"))


def all_preset_tokens_of(texts: DataFrame) -> DataFrame:
    """``text_id, part_id, preset, pos, token`` for all seven presets in one scan."""
    records = unique_records(texts).select("text_id", "part_id", blank_placeholder("text").alias("text"))
    return extract_presets(records, ["text_id", "part_id"], "text", PRESETS)


def m_code_frequency_of(texts: DataFrame) -> DataFrame:
    """``token, occurrences, records, parts`` for every M code."""
    return code_frequency_of(texts, "m_codes")


def m_code_weekly_counts_of(texts: DataFrame) -> DataFrame:
    """``token, week_start, occurrences, records``: M code use per calendar week of writing.

    ``week_start`` is the Monday of the week the record was written (copies of a
    record share ``written_at``, so each record counts once), which shows codes
    coming into use and falling out of it.
    """
    tokens = unique_matches(texts, "m_codes", ["text_id", "written_at"])
    week = F.trunc(F.to_date("written_at"), "week").alias("week_start")
    return tokens.groupBy("token", week).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("text_id").alias("records"))


def code_frequency_of(texts: DataFrame, preset: str) -> DataFrame:
    """``token, occurrences, records, parts`` for every match of ``preset``."""
    tokens = unique_matches(texts, preset)
    return tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("text_id").alias("records"),
        F.count_distinct("part_id").alias("parts"))


def part_code_profile_of(texts: DataFrame) -> DataFrame:
    """``part_id, records, m_codes, c_codes, phone_numbers``: what the texts of each part hold.

    Counts are of distinct records and of distinct values across them.  Each
    row contributes its record id and its distinct codes and numbers as tagged
    items; one distinct over ``(part_id, kind, value)`` (combined map-side, and
    spread over values, so the busy part is not one task) then a partial count
    per part give every figure in one pass.  Parts whose texts hold no code
    are listed with zero counts.
    """
    item = "array<struct<kind:string,value:string>>"

    def tagged(kind: str, preset: str):
        found = F.transform(F.array_distinct(matches("text", preset)),
                            lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))
        return F.coalesce(found, F.array().cast(item))

    record = F.array(F.struct(F.lit("record").alias("kind"), F.col("text_id").cast("string").alias("value")))
    items = F.concat(record, tagged("m_code", "m_codes"), tagged("c_code", "c_codes"),
                     tagged("phone", "phone_numbers"))
    distinct = (texts.select("part_id", F.explode(items).alias("it"))
                     .select("part_id", "it.kind", "it.value").distinct())

    def count_of(kind: str):
        return F.count_if(F.col("kind") == F.lit(kind))

    return distinct.groupBy("part_id").agg(
        count_of("record").alias("records"), count_of("m_code").alias("m_codes"),
        count_of("c_code").alias("c_codes"), count_of("phone").alias("phone_numbers"))


def late_load_share_by_source_of(texts: DataFrame, late_after: timedelta = LATE_AFTER) -> DataFrame:
    """``source, arrival, records, share, parent_share``: on-time and late loads per source.

    A record is ``late`` when it was loaded more than ``late_after`` after it
    was written, else ``on_time``.  ``share`` is relative to
    the source's records, ``parent_share`` is the source's part of all records.
    Each record counts once: copies share every column used here, so a
    distinct over them (combined map-side) comes first.
    """
    records = texts.select("text_id", "source", "written_at", "loaded_at").distinct()
    seconds = late_after.seconds + late_after.microseconds / 1_000_000
    allowance = F.make_dt_interval(F.lit(late_after.days), F.lit(0), F.lit(0),
                                   F.lit(seconds).cast("decimal(18,6)"))
    late = F.col("loaded_at") > F.col("written_at") + allowance
    arrival = F.when(late, F.lit("late")).otherwise(F.lit("on_time"))
    return (drilldown_share(records.select("source", arrival.alias("arrival")), "source", "arrival")
            .select("source", "arrival", "rows", "share", "parent_share")
            .withColumnRenamed("rows", "records"))


def phone_numbers_per_part_of(texts: DataFrame) -> DataFrame:
    """``part_id, phone, records, first_written``: distinct phone numbers of each part."""
    phones = texts.select("text_id", "part_id", "written_at",
                          F.explode(F.array_distinct(matches("text", "phone_numbers"))).alias("phone"))
    return phones.groupBy("part_id", "phone").agg(
        F.count_distinct("text_id").alias("records"),
        F.min("written_at").alias("first_written"))


def texts_without_codes_of(texts: DataFrame) -> DataFrame:
    """``text_id, part_id, source, reason``: records with neither an M code nor a C code.

    ``reason`` is ``empty`` for NULL or blank text, else ``no_code``.
    """
    # One pass over each text: a match of either pattern is a match of their alternation.
    has_code = contains_match("text", PRESETS["m_codes"] + "|" + PRESETS["c_codes"])
    empty = F.col("text").isNull() | (trim_blanks("text", BLANKS_AND_NEWLINES) == F.lit(""))
    # The pattern test stays in the filter only; the reason needs just the blank test.
    listed = texts.where(empty | ~has_code)
    reason = F.when(empty, F.lit("empty")).otherwise(F.lit("no_code"))
    return listed.select("text_id", "part_id", "source", reason.alias("reason")).distinct()


def m_code_c_code_pairs_of(texts: DataFrame) -> DataFrame:
    """``m_code, c_code, records, parts``: M and C codes found in the same record.

    Pairs are formed inside one record from its distinct codes, so the work per
    record is bounded by that record's own text.  Copies are dropped while a
    record is still two short lists: its pairs can be thousands of rows.
    """
    m = F.array_distinct(matches("text", "m_codes"))
    c = F.array_distinct(matches("text", "c_codes"))
    coded = texts.where(contains_match("text", PRESETS["m_codes"]) & contains_match("text", PRESETS["c_codes"]))
    records = coded.select("text_id", "part_id", m.alias("m"), c.alias("c")).distinct()
    # The lists are so much smaller than their pairs that adaptive execution would leave them to a few
    # tasks, each with a large share of the pairs.  A given number of partitions is kept.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (records.repartition(tasks, "text_id")
                    .select("text_id", "part_id", F.explode("m").alias("m_code"), "c")
                    .select("text_id", "part_id", "m_code", F.explode("c").alias("c_code")))
    return pairs.groupBy("m_code", "c_code").agg(
        F.count("text_id").alias("records"),
        F.count_distinct("part_id").alias("parts"))


def code_share_by_source_of(texts: DataFrame) -> DataFrame:
    """``source, occurrences, share``: each source's part of all M code matches."""
    tokens = unique_matches(texts, "m_codes", ["text_id", "source"])
    return category_share(tokens, "source", measure="occurrences")


def digit_pair_histogram_of(texts: DataFrame) -> DataFrame:
    """``pair, occurrences, records`` for every digit pair found."""
    tokens = unique_matches(texts, "digit_pairs", ["text_id"])
    return tokens.groupBy(F.col("token").alias("pair")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("text_id").alias("records"))


def m_code_first_seen_of(texts: DataFrame) -> DataFrame:
    """``token, first_written, first_part, last_loaded`` for every M code.

    The earliest ``(written_at, part_id)`` pair gives both the first write and, on
    a tie in time, the smallest part.
    """
    codes = texts.select("written_at", "part_id", "loaded_at",
                         F.explode(F.array_distinct(matches("text", "m_codes"))).alias("token"))
    first = F.min(F.struct("written_at", "part_id"))
    return (codes.groupBy("token")
                 .agg(first.alias("_first"), F.max("loaded_at").alias("last_loaded"))
                 .select("token", F.col("_first.written_at").alias("first_written"),
                         F.col("_first.part_id").alias("first_part"), "last_loaded"))


def part_word_chunk_counts_of(texts: DataFrame) -> DataFrame:
    """``part_id, chunk, occurrences``: a four-character word-chunk index per part."""
    chunks = unique_matches(texts, "word_chunks")
    return chunks.groupBy("part_id", F.col("token").alias("chunk")).agg(
        F.count(F.lit(1)).alias("occurrences"))


def approx_distinct_m_codes_of(texts: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """``distinct_codes, matches``: sketch-estimated distinct M codes, exact match count."""
    tokens = unique_matches(texts, "m_codes")
    return tokens.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_codes"),
                      F.count(F.lit(1)).alias("matches"))


def top_m_codes_of(texts: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """``token, occurrences``: the ``k`` most frequent M codes.

    Counted exactly with a partial aggregate (one row per distinct code leaves each
    task), then a distributed top-k; exact counts are within any error allowance.
    """
    tokens = unique_matches(texts, "m_codes")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("token")).limit(k)


def flattened_records_of(texts: DataFrame) -> DataFrame:
    """Part text rows with ``origin`` flattened and the load date added, one per record."""
    flat = texts.select(
        "text_id", "part_id", "source", "text", "written_at", "loaded_at",
        F.col("origin.file").alias("origin_file"), F.col("origin.sheet").alias("origin_sheet"),
        F.col("origin.line").alias("origin_line"), F.to_date("loaded_at").alias("load_date"))
    return flat.distinct()


def quotes_without_codes_of(quotes: DataFrame, texts: DataFrame) -> DataFrame:
    """``row_id, part_id, texts``: quotes whose part has no M or C code in any text.

    Texts shrink to one row per part before the join, so a part with a third of all
    texts costs no more there than any other.
    """
    coded = F.coalesce(F.col("text").rlike(PRESETS["m_codes"]) | F.col("text").rlike(PRESETS["c_codes"]), F.lit(False))
    per_part = (texts.select("part_id", "text_id", coded.alias("coded"))
                     .groupBy("part_id", "text_id").agg(F.max("coded").alias("coded"))
                     .groupBy("part_id").agg(F.count("text_id").alias("texts"), F.max("coded").alias("coded")))
    return (quotes.select("row_id", "part_id").join(per_part, "part_id", "left")
                  .where(~F.coalesce("coded", F.lit(False)))
                  .select("row_id", "part_id", F.coalesce("texts", F.lit(0)).cast("bigint").alias("texts")))


# Columns of the loaded part text table; ``load_date`` is its partition column.
LOADED_TEXTS_SCHEMA = ("text_id bigint, part_id bigint, source string, text string, "
                       "written_at timestamp_ntz, loaded_at timestamp_ntz, origin_file string, "
                       "origin_sheet string, origin_line int, load_date date")


def read_loaded_texts(spark: SparkSession, target: str) -> DataFrame:
    """The loaded part text table at ``target``."""
    return spark.read.schema(LOADED_TEXTS_SCHEMA).parquet(target)


def load_part_texts(texts: DataFrame, target: str) -> DataFrame:
    """Append the records not yet in ``target`` (partitioned by load date); return the table.

    Copies of a record share ``loaded_at``, hence ``load_date``, so matching on
    ``(load_date, text_id)`` lets Spark prune the target to the dates being
    loaded.  Loading the same input again appends nothing.
    """
    spark = texts.sparkSession
    incoming = flattened_records_of(texts)
    existing = read_loaded_texts(spark, target) if path_exists(spark, target) else None
    if existing is None:
        fresh = incoming
    else:
        # The load dates of the input (a calendar's worth at most) become a
        # partition filter: only those dates of the table are read.
        dates = [r[0] for r in texts.select(F.to_date("loaded_at")).distinct().collect()]
        seen = existing.where(F.col("load_date").isin(dates)).select("load_date", "text_id")
        fresh = incoming.join(seen, on=["load_date", "text_id"], how="left_anti")
    # Rebalance on the partition column: each date's rows go to few tasks (few
    # files per date) while adaptive execution splits a date that is too large.
    fresh = fresh.select(*incoming.columns).hint("rebalance", "load_date")
    fresh.write.mode("append").partitionBy("load_date").parquet(target)
    return read_loaded_texts(spark, target)


# -- (spark, data_dir) entry points --------------------------------------------------

def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part_texts")


def m_codes(spark, data_dir):
    return preset_matches_of(_texts(spark, data_dir), "m_codes")


def digit_pairs(spark, data_dir):
    return preset_matches_of(_texts(spark, data_dir), "digit_pairs")


def phone_numbers(spark, data_dir):
    return preset_matches_of(_texts(spark, data_dir), "phone_numbers")


def word_chunks(spark, data_dir):
    return preset_matches_of(_texts(spark, data_dir), "word_chunks")


def series_numbers(spark, data_dir):
    return preset_matches_of(_texts(spark, data_dir), "series_numbers")


def leading_m_code(spark, data_dir):
    return preset_matches_of(_texts(spark, data_dir), "leading_m_code")


def c_codes(spark, data_dir):
    return preset_matches_of(_texts(spark, data_dir), "c_codes")


def blanked_texts(spark, data_dir):
    return blanked_texts_of(_texts(spark, data_dir))


def all_preset_tokens(spark, data_dir):
    """Extract all seven presets and write the token table."""
    tokens = all_preset_tokens_of(_texts(spark, data_dir))
    return write_table(tokens, table_path(spark, "part_code_extraction", data_dir, "tokens"))


def m_code_frequency(spark, data_dir):
    return m_code_frequency_of(_texts(spark, data_dir))


def c_code_frequency(spark, data_dir):
    return code_frequency_of(_texts(spark, data_dir), "c_codes")


def m_code_weekly_counts(spark, data_dir):
    return m_code_weekly_counts_of(_texts(spark, data_dir))


def part_code_profile(spark, data_dir):
    return part_code_profile_of(_texts(spark, data_dir))


def late_load_share_by_source(spark, data_dir):
    return late_load_share_by_source_of(_texts(spark, data_dir))


def phone_numbers_per_part(spark, data_dir):
    return phone_numbers_per_part_of(_texts(spark, data_dir))


def texts_without_codes(spark, data_dir):
    return texts_without_codes_of(_texts(spark, data_dir))


def m_code_c_code_pairs(spark, data_dir):
    return m_code_c_code_pairs_of(_texts(spark, data_dir))


def code_share_by_source(spark, data_dir):
    return code_share_by_source_of(_texts(spark, data_dir))


def digit_pair_histogram(spark, data_dir):
    return digit_pair_histogram_of(_texts(spark, data_dir))


def m_code_first_seen(spark, data_dir):
    return m_code_first_seen_of(_texts(spark, data_dir))


def part_word_chunk_counts(spark, data_dir):
    return part_word_chunk_counts_of(_texts(spark, data_dir))


def approx_distinct_m_codes(spark, data_dir):
    return approx_distinct_m_codes_of(_texts(spark, data_dir))


def top_m_codes(spark, data_dir):
    return top_m_codes_of(_texts(spark, data_dir))


def part_text_load(spark, data_dir):
    """Load the part texts into the load-date partitioned table (idempotent)."""
    return load_part_texts(_texts(spark, data_dir), table_path(spark, "part_text_load", data_dir, "table"))


# -- Reference SQL (DuckDB dialect) --------------------------------------------------
# DuckDB's RE2 engine reads the same patterns the same way.

def _matches_sql(pattern: str, keys: str = "text_id, part_id") -> str:
    return ("WITH r AS (SELECT DISTINCT " + keys + ", text FROM part_texts), "
            "m AS (SELECT " + keys + ", regexp_extract_all(text, '" + pattern + "', 0) AS toks "
            "FROM r WHERE text IS NOT NULL) "
            "SELECT " + keys + ", (UNNEST(range(len(toks))))::BIGINT AS pos, UNNEST(toks) AS token FROM m")


M_CODES_SQL = _matches_sql(PRESETS["m_codes"])
DIGIT_PAIRS_SQL = _matches_sql(PRESETS["digit_pairs"])
PHONE_NUMBERS_SQL = _matches_sql(PRESETS["phone_numbers"])
WORD_CHUNKS_SQL = _matches_sql(PRESETS["word_chunks"])
SERIES_NUMBERS_SQL = _matches_sql(PRESETS["series_numbers"])
LEADING_M_CODE_SQL = _matches_sql(PRESETS["leading_m_code"])
C_CODES_SQL = _matches_sql(PRESETS["c_codes"])

BLANKED_TEXTS_SQL = """
SELECT text_id, part_id,
       CASE WHEN text = repeat(chr(160), 4) THEN '' ELSE text END AS text
FROM part_texts
"""

ALL_PRESET_TOKENS_SQL = (
    "WITH r AS (SELECT DISTINCT text_id, part_id, "
    "CASE WHEN text = repeat(chr(160), 4) THEN '' ELSE text END AS text FROM part_texts), "
    "p(preset, pattern, n) AS (VALUES " + ", ".join(
        "('" + name + "', '" + pattern + "', " + str(i) + ")" for i, (name, pattern) in enumerate(PRESETS.items())) + "), "
    "m AS (SELECT text_id, part_id, preset, n, regexp_extract_all(text, pattern, 0) AS toks "
    "FROM r, p WHERE text IS NOT NULL) "
    "SELECT text_id, part_id, preset, (UNNEST(range(len(toks))))::BIGINT AS pos, UNNEST(toks) AS token FROM m")

_M_TOKENS = "(" + M_CODES_SQL + ")"

M_CODE_FREQUENCY_SQL = f"""
SELECT token, count(*)::BIGINT AS occurrences, count(DISTINCT text_id)::BIGINT AS records,
       count(DISTINCT part_id)::BIGINT AS parts
FROM {_M_TOKENS} GROUP BY token
"""

C_CODE_FREQUENCY_SQL = f"""
SELECT token, count(*)::BIGINT AS occurrences, count(DISTINCT text_id)::BIGINT AS records,
       count(DISTINCT part_id)::BIGINT AS parts
FROM ({C_CODES_SQL}) GROUP BY token
"""

M_CODE_WEEKLY_COUNTS_SQL = """
WITH t AS (""" + _matches_sql(PRESETS["m_codes"], "text_id, written_at") + """)
SELECT token, CAST(date_trunc('week', written_at) AS DATE) AS week_start,
       count(*)::BIGINT AS occurrences, count(DISTINCT text_id)::BIGINT AS records
FROM t GROUP BY token, CAST(date_trunc('week', written_at) AS DATE)
"""

PART_CODE_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT text_id, part_id, text FROM part_texts WHERE text IS NOT NULL),
t AS (
  SELECT part_id, 'm' AS kind, UNNEST(regexp_extract_all(text, '""" + PRESETS["m_codes"] + """', 0)) AS value FROM r
  UNION ALL
  SELECT part_id, 'c', UNNEST(regexp_extract_all(text, '""" + PRESETS["c_codes"] + """', 0)) FROM r
  UNION ALL
  SELECT part_id, 'p', UNNEST(regexp_extract_all(text, '""" + PRESETS["phone_numbers"] + """', 0)) FROM r
),
p AS (SELECT part_id, count(DISTINCT text_id)::BIGINT AS records FROM part_texts GROUP BY part_id)
SELECT p.part_id, p.records,
  count(DISTINCT t.value) FILTER (WHERE t.kind = 'm')::BIGINT AS m_codes,
  count(DISTINCT t.value) FILTER (WHERE t.kind = 'c')::BIGINT AS c_codes,
  count(DISTINCT t.value) FILTER (WHERE t.kind = 'p')::BIGINT AS phone_numbers
FROM p LEFT JOIN t ON p.part_id = t.part_id
GROUP BY p.part_id, p.records
"""

LATE_LOAD_SHARE_BY_SOURCE_SQL = """
WITH r AS (SELECT DISTINCT text_id, source, written_at, loaded_at FROM part_texts),
a AS (SELECT source, CASE WHEN loaded_at > written_at + INTERVAL 1 DAY THEN 'late' ELSE 'on_time' END AS arrival
      FROM r)
SELECT source, arrival, count(*)::BIGINT AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
       sum(count(*)) OVER (PARTITION BY source) / sum(count(*)) OVER () AS parent_share
FROM a GROUP BY source, arrival
"""

PHONE_NUMBERS_PER_PART_SQL = """
WITH p AS (SELECT text_id, part_id, written_at,
    UNNEST(regexp_extract_all(text, '""" + PRESETS["phone_numbers"] + """', 0)) AS phone
  FROM part_texts WHERE text IS NOT NULL)
SELECT part_id, phone, count(DISTINCT text_id)::BIGINT AS records, min(written_at) AS first_written
FROM p GROUP BY part_id, phone
"""

TEXTS_WITHOUT_CODES_SQL = """
SELECT DISTINCT text_id, part_id, source,
  CASE WHEN text IS NULL OR trim(text, ' ' || chr(9) || chr(10) || chr(160)) = '' THEN 'empty'
       ELSE 'no_code' END AS reason
FROM part_texts
WHERE text IS NULL OR NOT (regexp_matches(text, '""" + PRESETS["m_codes"] + """')
                           OR regexp_matches(text, '""" + PRESETS["c_codes"] + """'))
"""

M_CODE_C_CODE_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT text_id, part_id, text FROM part_texts WHERE text IS NOT NULL),
m AS (SELECT DISTINCT text_id, part_id, UNNEST(regexp_extract_all(text, '""" + PRESETS["m_codes"] + """', 0)) AS m_code FROM r),
c AS (SELECT DISTINCT text_id, UNNEST(regexp_extract_all(text, '""" + PRESETS["c_codes"] + """', 0)) AS c_code FROM r)
SELECT m_code, c_code, count(DISTINCT m.text_id)::BIGINT AS records, count(DISTINCT part_id)::BIGINT AS parts
FROM m JOIN c USING (text_id) GROUP BY m_code, c_code
"""

CODE_SHARE_BY_SOURCE_SQL = """
WITH t AS """ + "(" + _matches_sql(PRESETS["m_codes"], "text_id, source") + """)
SELECT source, count(*)::BIGINT AS occurrences, count(*) / sum(count(*)) OVER () AS share
FROM t GROUP BY source
"""

DIGIT_PAIR_HISTOGRAM_SQL = """
WITH t AS """ + "(" + _matches_sql(PRESETS["digit_pairs"], "text_id") + """)
SELECT token AS pair, count(*)::BIGINT AS occurrences, count(DISTINCT text_id)::BIGINT AS records
FROM t GROUP BY token
"""

M_CODE_FIRST_SEEN_SQL = """
WITH t AS (SELECT text_id, part_id, written_at, loaded_at,
    UNNEST(regexp_extract_all(text, '""" + PRESETS["m_codes"] + """', 0)) AS token
  FROM part_texts WHERE text IS NOT NULL)
SELECT token, min(written_at) AS first_written,
       arg_min(part_id, (written_at, part_id)) AS first_part, max(loaded_at) AS last_loaded
FROM t GROUP BY token
"""

PART_WORD_CHUNK_COUNTS_SQL = """
WITH t AS """ + "(" + WORD_CHUNKS_SQL + """)
SELECT part_id, token AS chunk, count(*)::BIGINT AS occurrences FROM t GROUP BY part_id, token
"""

PART_TEXT_LOAD_SQL = """
SELECT DISTINCT text_id, part_id, source, text, written_at, loaded_at,
       origin.file AS origin_file, origin.sheet AS origin_sheet, origin.line AS origin_line,
       CAST(loaded_at AS DATE) AS load_date
FROM part_texts
"""
