"""Benchmark passages in made-up documents against a search of every window."""

import random
import re

import pytest

from tessera.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items, n):
    own, hit, names = words_of(text), set(), set()
    for name, item in items:
        words = words_of(item)
        width = min(n, len(words))
        windows = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
        for i in range(len(own) - width + 1):
            if tuple(own[i:i + width]) in windows:
                hit.update(range(i, i + width))
                names.add(str(name))
    return len(own), hit, sorted(names - {"None"})


@pytest.fixture(scope="module")
def items(spark, odd_documents):
    """Made-up benchmark: parts of the documents in other case and punctuation, short items, nulls, a repeated row."""
    rng = random.Random(2)
    texts = [r.text for r in odd_documents.select("text").collect() if r.text and 20 < len(r.text.split()) < 400]
    rows = []
    for i in range(30):
        words = rng.choice(texts).split()
        start = rng.randrange(len(words) - 15)
        rows.append((i, ", ".join(words[start:start + rng.choice([3, 9, 10, 11, 15])]).upper()))
    rows += [rows[0], (rows[1][0], "another item under the same id w1 w2"), (None, rows[2][1]), (40, None), (41, "?!"), (42, "Word")]
    return spark.createDataFrame(rows, "item_id long, text string"), rows


@pytest.mark.parametrize("bytes_a_pass", [decontaminate.BYTES_A_PASS, 8000])
def test_overlap_of_every_document(odd_documents, items, bytes_a_pass):
    found = decontaminate.benchmark_overlap(odd_documents, items[0], columns=["doc_id", "text", "score"], bytes_a_pass=bytes_a_pass).collect()
    assert len(found) == odd_documents.count()
    for row in found:
        count, hit, names = overlap(row.text, items[1], 10)
        assert (row.n_words, row.n_hit, row["items"]) == (count, len(hit), names)
        assert {i for s in row.spans for i in range(s.start, s.end)} == hit
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_removal(spark, odd_documents, items):
    clean = decontaminate.remove_benchmark(odd_documents, items[0])
    assert clean.columns == odd_documents.columns and clean.count() == odd_documents.count()
    before = {(r.doc_id, r["id"], len(words_of(r.text)), r.text) for r in odd_documents.collect() if not overlap(r.text, items[1], 10)[1]}
    after = {(r.doc_id, r["id"], len(words_of(r.text)), r.text) for r in clean.collect()}
    assert before <= after
    kept = decontaminate.remove_benchmark(odd_documents, items[0], whole_documents=True)
    assert {(r.doc_id, r["id"], len(words_of(r.text)), r.text) for r in kept.collect()} == before
    docs = spark.createDataFrame([("One, two THREE four. Five!  ",)], "text string")
    bench = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert decontaminate.remove_benchmark(docs, bench).collect()[0].text == "One four. Five!  "


def test_empty_tables(odd_documents, items):
    assert decontaminate.benchmark_overlap(odd_documents.limit(0), items[0]).count() == 0
    rows = decontaminate.benchmark_overlap(odd_documents, items[0].limit(0)).collect()
    assert len(rows) == odd_documents.count() and not any(r.n_hit or r["items"] for r in rows)
