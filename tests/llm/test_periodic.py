"""Periodic runs of made-up texts against a search of every period and start."""

import random
import re

import numpy as np
import pytest

from tessera.llm import periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period) and end > start:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    words, letters = [], rng.choice(["a", "ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
    for _ in range(rng.randint(0, 12)):
        pattern = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 4, 5, 10, 11, 21, 42, 43]))]
        words += (pattern * rng.randint(1, 8))[rng.randrange(len(pattern)):]
    return words


@pytest.mark.parametrize("largest", [8, periodic.LARGEST_BLOCK])
def test_runs_of_many_texts_at_once(monkeypatch, largest):
    monkeypatch.setattr(periodic, "LARGEST_BLOCK", largest)
    rng = random.Random(3)
    texts = [repetitive_text(rng) for _ in range(150)]
    hashes = np.array([hash(w) % 2**64 for text in texts for w in text], np.uint64)
    first = np.cumsum([0, *(len(text) for text in texts)])
    runs = periodic.find_runs(hashes, first)
    want = [(begin + start, length, period) for begin, text in zip(first, texts) for start, length, period in all_runs(text)]
    assert list(zip(runs.start, runs.end - runs.start, runs.period)) == want


@pytest.mark.parametrize("size", [4, 64, 256, 4096, 1 << 16])
def test_transform_is_exact(size):
    rng = np.random.default_rng(size)
    x = periodic.centred(rng.integers(0, periodic.PRIME, (2, size)).astype(float))
    assert (periodic.centred(periodic.restore(periodic.transform(x)) - size * x) == 0).all()


def test_documents_with_every_odd_case(odd_documents):
    rows = periodic.periodic_runs(odd_documents, columns=["doc_id", "text", "score"]).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        words = WORD.findall(row.text or "")
        if len(words) > 2000:
            continue
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic.periodic_runs(odd_documents.limit(0)).count() == 0
