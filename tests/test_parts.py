"""Extraction over part texts: reference SQL, worked examples, edge cases, plan shape."""

import pytest
from helpers import assert_matches_sql, duck
from pyspark.sql import functions as F

import conftest
from tessera.functions.patterns import PRESETS
from tessera.operators.extract import extract_matches, extract_presets
from tessera.plans import parts

CASES = [
    (parts.m_codes, parts.M_CODES_SQL),
    (parts.digit_pairs, parts.DIGIT_PAIRS_SQL),
    (parts.phone_numbers, parts.PHONE_NUMBERS_SQL),
    (parts.word_chunks, parts.WORD_CHUNKS_SQL),
    (parts.series_numbers, parts.SERIES_NUMBERS_SQL),
    (parts.leading_m_code, parts.LEADING_M_CODE_SQL),
    (parts.c_codes, parts.C_CODES_SQL),
    (parts.blanked_texts, parts.BLANKED_TEXTS_SQL),
    (parts.m_code_frequency, parts.M_CODE_FREQUENCY_SQL),
    (parts.phone_numbers_per_part, parts.PHONE_NUMBERS_PER_PART_SQL),
    (parts.texts_without_codes, parts.TEXTS_WITHOUT_CODES_SQL),
    (parts.m_code_c_code_pairs, parts.M_CODE_C_CODE_PAIRS_SQL),
    (parts.code_share_by_source, parts.CODE_SHARE_BY_SOURCE_SQL),
    (parts.digit_pair_histogram, parts.DIGIT_PAIR_HISTOGRAM_SQL),
    (parts.m_code_first_seen, parts.M_CODE_FIRST_SEEN_SQL),
    (parts.part_word_chunk_counts, parts.PART_WORD_CHUNK_COUNTS_SQL),
    (parts.c_code_frequency, parts.C_CODE_FREQUENCY_SQL),
    (parts.late_load_share_by_source, parts.LATE_LOAD_SHARE_BY_SOURCE_SQL),
    (parts.part_code_profile, parts.PART_CODE_PROFILE_SQL),
    (parts.m_code_weekly_counts, parts.M_CODE_WEEKLY_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, plan, sql):
    d = conftest.data_dir(scale)
    assert assert_matches_sql(plan(spark, d), duck(d), sql) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_presets_match_sql(spark, scale):
    d = conftest.data_dir(scale)
    texts = parts._texts(spark, d)
    assert assert_matches_sql(parts.all_preset_tokens_of(texts), duck(d), parts.ALL_PRESET_TOKENS_SQL) > 0


def test_load_is_idempotent(spark, scratch, sf_dir):
    texts = parts._texts(spark, sf_dir)
    target = scratch + "/part_text_load"
    first = parts.load_part_texts(texts, target)
    assert assert_matches_sql(first, duck(sf_dir), parts.PART_TEXT_LOAD_SQL) > 0
    again = parts.load_part_texts(texts, target)
    assert again.count() == first.count() == texts.select("text_id").distinct().count()


def _texts(spark, rows):
    return spark.createDataFrame(rows, "text_id long, part_id long, text string")


# Texts invented for this test (no real phone or part numbers), with matches worked out by hand.
SAMPLE = [(1, 10, "Flange for pump M23456, ask 0371-5550199 or 13900000001"), (2, 20, "ring C445566 xM3000 M40009")]

EXPECTED = {
    "m_codes": {1: ["M23456"], 2: ["M40009"]},
    "phone_numbers": {1: ["0371-5550199", "13900000001"]},
    "leading_m_code": {},
    "c_codes": {2: ["C44556"]},
}


@pytest.mark.parametrize("preset", list(EXPECTED))
def test_worked_examples(spark, preset):
    got = {}
    rows = extract_matches(_texts(spark, SAMPLE), ["text_id"], "text", preset).collect()
    for r in sorted(rows, key=lambda r: (r.text_id, r.pos)):
        got.setdefault(r.text_id, []).append(r.token)
    assert got == EXPECTED[preset]


# Made-up edge-case texts; none is a real code or phone number.
EDGE = [
    ("m_codes", "M10001 M10001", ["M10001", "M10001"]),
    ("m_codes", "m10001", []),
    ("m_codes", "M50001", []),
    ("m_codes", "XRM1２３４５", ["M1２３４５"]),
    ("m_codes", "M2٣٤٥٦", ["M2٣٤٥٦"]),
    ("phone_numbers", "13000000006", ["13000000006"]),
    ("phone_numbers", "012-1234567", []),
    ("phone_numbers", "01234-123456789", ["01234-12345678"]),
    ("word_chunks", "über", ["über"]),
    ("word_chunks", "零件编号", ["零件编号"]),
    ("word_chunks", "x²yz", ["x²yz"]),
    ("word_chunks", "abcdefghi", ["abcd", "efgh"]),
    ("word_chunks", "ab\u00a0cdef", ["cdef"]),
    ("digit_pairs", "0505", ["05", "05"]),
    ("digit_pairs", "455", ["45"]),
    ("leading_m_code", ",M10001", [",M10001"]),
    ("leading_m_code", "sM10001 sM10002", ["sM10001"]),
    ("leading_m_code", "x,M10001", []),
    ("leading_m_code", " ,M10001", []),
    ("c_codes", "C123456", ["C12345"]),
    ("c_codes", "C1234 c12345", []),
    ("series_numbers", "45678", ["4567"]),
]


@pytest.mark.parametrize("preset,text,tokens", EDGE)
def test_edge_cases(spark, preset, text, tokens):
    rows = extract_matches(_texts(spark, [(1, 1, text)]), ["text_id"], "text", preset).collect()
    assert [r.token for r in sorted(rows, key=lambda r: r.pos)] == tokens
    assert [r.pos for r in sorted(rows, key=lambda r: r.pos)] == list(range(len(tokens)))


def test_null_and_empty_text_give_no_rows(spark):
    df = _texts(spark, [(1, 1, None), (2, 1, ""), (3, 1, "\u00a0" * 4)])
    assert extract_presets(df, ["text_id"], "text").count() == 0


def test_copies_count_once(spark):
    df = spark.createDataFrame(
        [(1, 5, "erp_export", "M10001 M10001 C12345", None, None, None)] * 3
        + [(2, 6, "email", "M10001", None, None, None)],
        "text_id long, part_id long, source string, text string, written_at timestamp_ntz, "
        "loaded_at timestamp_ntz, origin struct<file:string,sheet:string,line:int>")
    freq = {r.token: (r.occurrences, r.records, r.parts) for r in parts.m_code_frequency_of(df).collect()}
    assert freq == {"M10001": (3, 2, 2)}
    pairs = parts.m_code_c_code_pairs_of(df).collect()
    assert [(r.m_code, r.c_code, r.records, r.parts) for r in pairs] == [("M10001", "C12345", 1, 1)]
    assert parts.preset_matches_of(df, "m_codes").count() == 3


def test_code_pairs_are_made_once_per_record(spark):
    # Made-up texts: a record with its copy, one without a part, two without an id, and some that lack a code.
    df = spark.createDataFrame(
        [(1, 5, "M10001 M20002 C12345")] * 2 + [(2, 5, "M10001 C12345 C12345"), (3, None, "M10001C12345")]
        + [(None, 6, "M20002 C54321")] * 2 + [(4, 7, "M10001"), (5, 7, "C12345"), (6, 7, ""), (7, 7, None)],
        "text_id long, part_id long, text string")
    pairs = parts.m_code_c_code_pairs_of(df)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        ("M10001", "C12345", 3, 1), ("M20002", "C12345", 1, 1), ("M20002", "C54321", 0, 1)]
    # No step repeats every pair for each of the two counts.
    assert "Expand" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_part_code_profile_on_built_rows(spark):
    # Made-up texts: copies count once, a code repeated across records counts once,
    # and a part whose only text is NULL still appears.
    df = spark.createDataFrame(
        [(1, 5, "M10001 C12345 0711-1234567"), (1, 5, "M10001 C12345 0711-1234567"),
         (2, 5, "M10001 M20002"), (3, 6, None), (4, 7, "no codes here")],
        "text_id long, part_id long, text string")
    got = sorted(tuple(r) for r in parts.part_code_profile_of(df).collect())
    assert got == [(5, 2, 2, 1, 1), (6, 1, 0, 0, 0), (7, 1, 0, 0, 0)]


def test_weekly_code_counts_on_built_rows(spark):
    # Made-up records: a Sunday and the next Monday fall in different weeks;
    # the copy of record 1 counts once.
    rows = [(1, 5, "M10001 M10001", "2026-03-01 23:00:00"), (1, 5, "M10001 M10001", "2026-03-01 23:00:00"),
            (2, 5, "xM10001", "2026-03-02 01:00:00"), (3, 6, "M20002", "2026-03-04 12:00:00")]
    df = spark.createDataFrame(rows, "text_id long, part_id long, text string, written_at string")
    df = df.withColumn("written_at", F.col("written_at").cast("timestamp_ntz"))
    got = sorted((r.token, str(r.week_start), r.occurrences, r.records)
                 for r in parts.m_code_weekly_counts_of(df).collect())
    assert got == [("M10001", "2026-02-23", 2, 1), ("M10001", "2026-03-02", 1, 1),
                   ("M20002", "2026-03-02", 1, 1)]


def test_late_loads_on_built_rows(spark):
    # Made-up records: exactly one day after writing is still on time; copies count once.
    rows = [(1, 5, "email", "x", "2026-05-01 08:00:00", "2026-05-02 08:00:00"),
            (2, 5, "email", "x", "2026-05-01 08:00:00", "2026-05-02 08:00:01"),
            (2, 5, "email", "x", "2026-05-01 08:00:00", "2026-05-02 08:00:01"),
            (3, 6, "scan", None, "2026-05-01 08:00:00", "2026-05-01 09:00:00")]
    df = spark.createDataFrame(rows, "text_id long, part_id long, source string, text string, "
                                     "written_at string, loaded_at string")
    df = df.select("text_id", "part_id", "source", "text", F.col("written_at").cast("timestamp_ntz").alias("written_at"),
                   F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
    got = sorted((r.source, r.arrival, r.records, r.share, r.parent_share)
                 for r in parts.late_load_share_by_source_of(df).collect())
    third = 1 / 3
    assert got == [("email", "late", 1, 0.5, 2 * third), ("email", "on_time", 1, 0.5, 2 * third),
                   ("scan", "on_time", 1, 1.0, third)]


def test_approx_distinct_is_close(spark, sf_dir):
    texts = parts._texts(spark, sf_dir)
    est = parts.approx_distinct_m_codes_of(texts).collect()[0]
    exact = parts.m_code_frequency_of(texts)
    assert abs(est.distinct_codes - exact.count()) <= 0.05 * exact.count()
    assert est.matches == exact.agg(F.sum("occurrences")).collect()[0][0]


def test_top_codes_against_full_count(spark, sf_dir):
    texts = parts._texts(spark, sf_dir)
    top = parts.top_m_codes_of(texts).collect()
    full = sorted(((r.occurrences, r.token) for r in parts.m_code_frequency_of(texts).collect()),
                  key=lambda x: (-x[0], x[1]))
    assert [(r.occurrences, r.token) for r in top] == full[:20]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_runs_in_the_scan_stage(spark, sf_dir):
    texts = parts._texts(spark, sf_dir)
    plan = _plan(extract_matches(texts, ["text_id"], "text", "m_codes"))
    assert "Exchange" not in plan and "Python" not in plan
    assert "Generate" in plan


def test_projection_reaches_the_scan(spark, sf_dir):
    plan = _plan(parts.m_codes(spark, sf_dir))
    assert "ReadSchema: struct<text_id:bigint,part_id:bigint,text:string>" in plan


def test_parts_without_codes_keep_their_quotes(spark):
    texts = spark.createDataFrame([(1, 7, "plain bolt"), (1, 7, "plain bolt"), (2, 7, None), (3, 8, "see M10001")],
                                  "text_id long, part_id long, text string")
    quotes = spark.createDataFrame([(100, 7), (101, 8), (102, 9)], "row_id long, part_id long")
    got = {tuple(r) for r in parts.quotes_without_codes_of(quotes, texts).collect()}
    assert got == {(100, 7, 2), (102, 9, 0)}


def test_a_tokens_row_is_whole(spark):
    from tessera.operators.extract import preset_tokens
    rows = _texts(spark, [(1, 1, "M10001 C12345"), (2, 1, None)]).select(
        "text_id", preset_tokens("text", {p: PRESETS[p] for p in ("m_codes", "c_codes")}).alias("t")).collect()
    assert {r.text_id: [tuple(t) for t in r.t] for r in rows} == {
        1: [("m_codes", 0, "M10001"), ("c_codes", 0, "C12345")], 2: []}
