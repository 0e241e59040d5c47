"""Brute-force and property checks independent of the reference SQL."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.patterns import PRESETS
from tessera.operators.extract import extract_presets
from tessera.operators.shares import category_share, cumulative_bands, drilldown_share
from tessera.plans import parts

# The same presets in Python's ``regex`` syntax, where \d is any Unicode decimal
# digit; used as a second, independent regular-expression engine.
PYTHON_PATTERNS = {
    "m_codes": r"M[1-4]\d{4}",
    "digit_pairs": r"[0-4][5-9]",
    "phone_numbers": r"0\d{3,4}-\d{7,8}|1\d{10}",
    "word_chunks": r"[\p{L}\p{N}_]{4}",
    "series_numbers": r"[4-5]\d{3}",
    "leading_m_code": r"\A[,s]M[1-4]\d{4}",
    "c_codes": r"C\d{5}",
}


def test_presets_agree_with_python_regex(spark, sf_dir):
    texts = parts._texts(spark, sf_dir).select("text_id", "text").distinct()
    got = {}
    for r in extract_presets(texts, ["text_id"], "text", PRESETS).collect():
        got.setdefault((r.text_id, r.preset), []).append((r.pos, r.token))
    expected = {}
    for r in texts.collect():
        if r.text is None:
            continue
        for name, pattern in PYTHON_PATTERNS.items():
            found = regex.findall(pattern, r.text)
            if found:
                expected[(r.text_id, name)] = list(enumerate(found))
    assert {k: sorted(v) for k, v in got.items()} == expected


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", None]),
              st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False))),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_shares_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "p string, c string, w double").repartition(3)
    # Brute force in Python: counts per parent and per (parent, child).
    n = len(rows)
    per_parent, per_pair = {}, {}
    for p, c, _ in rows:
        per_parent[p] = per_parent.get(p, 0) + 1
        per_pair[(p, c)] = per_pair.get((p, c), 0) + 1
    shares = {r.p: r.share for r in category_share(df, "p").collect()}
    assert shares == {p: k / n for p, k in per_parent.items()}
    split = drilldown_share(df, "p", "c").collect()
    for r in split:
        assert r.rows == per_pair[(r.p, r.c)]
        assert abs(r.share - per_pair[(r.p, r.c)] / per_parent[r.p]) < 1e-12
        assert abs(r.parent_share - per_parent[r.p] / n) < 1e-12
    weights = {}
    for p, _, w in rows:
        if w is not None:
            weights[p] = weights.get(p, 0.0) + w
    weighted = {r.p: r.rows for r in category_share(df, "p", weight="w").collect()}
    for p in per_parent:
        if p in weights:
            assert abs(weighted[p] - weights[p]) < 1e-9
        else:
            assert weighted[p] is None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(weights=st.lists(st.integers(min_value=1, max_value=1000), min_size=1, max_size=12))
def test_bands_tile_the_unit_interval(spark, weights):
    df = spark.createDataFrame([("g", i, w) for i, w in enumerate(weights)], "g string, o long, w long")
    shares = df.withColumn("share", F.col("w") / F.sum("w").over(Window.partitionBy("g")))
    bands = sorted(cumulative_bands(shares, "g", [F.col("o")]).collect(), key=lambda r: r.o)
    assert bands[0].band_lo == 0.0
    assert abs(bands[-1].band_hi - 1.0) < 1e-12
    assert [r.stack_index for r in bands] == list(range(len(weights) - 1, -1, -1))
    for a, b in zip(bands, bands[1:]):
        assert a.band_hi == b.band_lo


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 8), st.integers(0, 3)), min_size=1, max_size=40),
       splits=st.integers(1, 4), seed=st.integers(0, 1000))
def test_upsert_equals_latest_row_per_key(spark, rows, splits, seed):
    import random
    import tempfile

    from tessera.operators.latest import latest_per_key
    from tessera.operators.upsert import upsert_latest
    # Made-up rows: the payload is a function of (id, time), as rows tied there are identical.
    full = [(k, t, f"v{k}-{t}") for k, t in rows]
    random.Random(seed).shuffle(full)
    root = tempfile.mkdtemp(prefix="tessera-upsert-") + "/t"
    schema = "id long, t long, payload string"
    for i in range(splits):
        piece = full[i::splits]
        table = upsert_latest(spark.createDataFrame(piece, schema), root, "id", "t")
    expected = latest_per_key(spark.createDataFrame(full, schema), "id", "t")
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in expected.collect())
