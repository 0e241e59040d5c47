"""The corpus pipeline's steps on small invented documents with odd rows and clashing column names."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = "the red fox ran over a low wall and met nine old cats near our barn while rain fell".split()
SCHEMA = "doc_id long, text string, source string, _id long, _key string, _score double, row string, key long, live string, label int"


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(12)
    prose = lambda n: " ".join(random.choice(WORDS, n))
    base = prose(150)
    texts = [(1, base), (2, base.replace("fox", "dog", 1)), (None, base + " end"), (None, prose(60)), (None, None), (5, ""), (6, " "), (7, "Two words"),
             (7, prose(70)), (8, prose(80) + " token=s3cr3tInvented"), (8, "x"), (9, None)]
    out = [(i, t, "ab"[n % 2] if n % 5 else None, n, f"k{n}", n / 2, "r", n, "l", n) for n, (i, t) in enumerate(texts)]
    return out + [out[9], out[3]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name,step", corpus_pipeline.STAGES)
def test_steps_keep_odd_rows_and_columns(spark, rows, folder, name, step):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = step(spark, docs, folder)
    found = [tuple(r) for r in got.collect()]
    if name == "pack":
        assert sum(r.start == 0 for r in got.collect()) == len(rows)
    else:
        assert got.columns == docs.columns
    if name == "similar":
        kept = [(r[0], r[1]) for r in found]
        assert len(kept) == len(set(kept)) == len({(r[0], r[1]) for r in rows}) - 2
        assert (1, rows[0][1]) in kept and not {rows[1][:2], rows[2][:2]} & set(kept)
    elif name == "secrets":
        assert len(found) == len(rows)
        assert {r[1] for r in found} - {r[1] for r in rows} == {rows[9][1].replace("token=s3cr3tInvented", "[secret]")}
    if name in ("quality", "similar", "mix"):
        assert set(found) <= set(rows)
    if name == "mix":
        assert found and all((r[1] or "").strip() for r in found)
    assert step(spark, docs.limit(0), folder).count() == 0
