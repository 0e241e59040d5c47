"""Benchmark passages in texts against brute force over small invented rows."""

import collections
import hashlib
import re

import numpy as np
import pytest

from tessera.llm import benchmark_text

WORDS = "the red fox ran over a low wall and met nine old cats".split()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_row(row, items, width):
    words, hit, named = words_of(row[1]), set(), set()
    for name, text in items:
        item = words_of(text)
        windows = {tuple(item[i:i + width]) for i in range(max(1, len(item) - width + 1))} - {()}
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named.add(name)
    return row[0], len(words), len(hit), ",".join(sorted(str(n) for n in named - {None}))


@pytest.fixture(scope="module")
def tables(spark):
    random = np.random.default_rng(6)
    prose = lambda n, of=4: " ".join(random.choice(WORDS[:of], n))
    items = [(i, prose(int(n))) for i, n in enumerate(random.integers(3, 14, 12))]
    items += [(20, prose(30, 13)), (21, "Ünïcode: Wörds, 3rd-party"), (22, None), (23, ""), (24, " ,. "), (None, prose(7, 13)), (3, prose(5))]
    texts = [prose(int(n)) for n in random.integers(0, 60, 40)]
    texts += [f"Before {items[12][1].upper()} after", "so ünïcode wörds\n3RD party!", None, "", "--", prose(900, 13) + " " + items[12][1]]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[40]), (3, "another text")]
    return (rows, items, spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("width,automaton,strip", [(10, 1 << 23, 1 << 20), (4, 1 << 23, 30), (4, 200, 1 << 20), (1, 300, 50)])
def test_found_passages(tables, monkeypatch, width, automaton, strip):
    rows, items, documents, benchmark = tables
    monkeypatch.setattr(benchmark_text, "AUTOMATON_BYTES", automaton)
    names = [(None if n is None else str(n), (t or "").encode().translate(benchmark_text.FOLD).split()) for n, t in items]
    reader = benchmark_text.Automaton(names, width)
    monkeypatch.setattr(benchmark_text, "STRIP_BYTES", strip)
    for row in rows:
        total, runs, names = reader.read((row[1] or "").encode())
        assert (row[0], total, sum(b - a for a, b in runs), ",".join(sorted(names - {None}))) == expected_row(row, items, width)
    got = benchmark_text.find_items(documents, benchmark, width).collect()
    found = collections.Counter((r.doc_id, r.n_words, sum(x.end - x.start for x in r.runs), ",".join(r.item_ids)) for r in got)
    assert found == collections.Counter(expected_row(r, items, width) for r in rows)


def test_passages_are_removed(spark):
    item = "one two three four five six"
    rows = [(1, "A b, c! One two (three) four five six. D e f " + "x " * 30, 7), (2, item + " and", 7), (3, None, 7), (4, "clean. text", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, hit long")
    got = benchmark_text.remove_items(documents, spark.createDataFrame([("q", item)], "item_id string, text string"), width=5)
    assert got.columns == documents.columns
    assert {r[0]: r[1:] for r in got.collect()} == {1: ("A b, c! . D e f " + "x " * 30, 7), 3: (None, 7), 4: ("clean. text", None)}


def test_empty_tables_and_the_report(spark, tmp_path):
    documents = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(10, "B c d e f g h i j k l"), (9, "g, h, i")], "item_id long, text string")
    assert benchmark_text.find_items(documents.limit(0), items).count() == 0
    assert {r.n_words for r in benchmark_text.find_items(documents, items.limit(0)).collect()} == {11, 1}
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r[1:] for r in benchmark_text.benchmark_overlaps(spark, str(tmp_path)).collect()}
    digest = lambda names: hashlib.sha256(names).hexdigest()
    assert got == {1: (11, 10, 2, digest(b"10,9"), True), 2: (1, 0, 0, digest(b""), False)}
