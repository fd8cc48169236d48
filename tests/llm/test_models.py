"""Trained and fitted operators: against plain versions, by recall, or by held-out accuracy."""

import gzip
import json
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hnsw, kneser_ney, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_language_model_equals_plain_counts(odd_documents):
    train = F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))
    model = kneser_ney.train(odd_documents.filter(train))
    out = kneser_ney.score_texts(odd_documents, model).select("doc_id", "text", "n_tokens", "n_known", "base_score", "score").collect()

    def tokens(text):
        return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    pairs, single = Counter(), Counter()
    for r in out:
        if r.doc_id is None or r.doc_id % 7 != 2:
            words = tokens(r.text)
            single.update(words)
            pairs.update(zip(["<begin>", *words], words))

    def discounts(counts):
        n = Counter(counts)
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.05) for k in (1, 2, 3))]

    before, context, followers = Counter(w for _, w in pairs), Counter(), defaultdict(list)
    for (a, _), n in pairs.items():
        context[a] += n
        followers[a].append(n)
    d1, d2 = discounts(before.values()), discounts(pairs.values())
    spare = sum(d1[min(n, 3)] for n in before.values()) / len(pairs)
    assert model.tokens == single.total() and model.types == len(single)
    for r in out:
        words, base, score = tokens(r.text), 0.0, 0.0
        for a, w in zip(["<begin>", *words], words):
            p = (before[w] - d1[min(before[w], 3)]) / len(pairs) + spare / (len(single) + 1)
            if context[a]:
                p = (pairs[a, w] - d2[min(pairs[a, w], 3)] + sum(d2[min(n, 3)] for n in followers[a]) * p) / context[a]
            score += math.log10(p)
            base += math.log10((single[w] + 1) / (single.total() + len(single) + 1))
        assert (r.n_tokens, r.n_known) == (len(words), sum(single[w] > 0 for w in words))
        assert math.isclose(r.score, score, rel_tol=1e-9) and math.isclose(r.base_score, base, rel_tol=1e-9)


@pytest.mark.parametrize("order", [3, 4])
def test_longer_contexts_equal_plain_counts(odd_documents, order):
    model = kneser_ney.train(odd_documents.filter("doc_id % 7 != 2"), order=order)
    out = kneser_ney.score_texts(odd_documents, model).select("doc_id", "text", "score").collect()

    def grams(text):
        """For each token, it and up to ``order - 1`` tokens before it, the begin included."""
        tokens = ["<begin>", *WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
        return [tuple(tokens[max(0, i - order + 1):i + 1]) for i in range(1, len(tokens))]

    raw = Counter(g for r in out if r.doc_id is not None and r.doc_id % 7 != 2 for g in grams(r.text))
    counts = {order: {g: n for g, n in raw.items() if len(g) == order}}
    for size in range(order - 1, 0, -1):  # different words before, but occurrences at the begin
        counts[size] = Counter(g[1:] for g in counts[size + 1]) + Counter({g: n for g, n in raw.items() if len(g) == size})
    discount, followers = {}, defaultdict(list)
    for size, known in counts.items():
        n = Counter(known.values())
        discount[size] = [0, 0.5, 0.5, 0.5]
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            discount[size] = [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.05) for k in (1, 2, 3))]
        for g, count in known.items():
            followers[g[:-1]].append(count)

    def probability(g):
        if not g:
            return 1 / (len(counts[1]) + 1)
        lower, own, d = probability(g[1:]), followers.get(g[:-1]), discount[len(g)]
        count = counts[len(g)].get(g, 0)
        return (count - d[min(count, 3)] + sum(d[min(n, 3)] for n in own) * lower) / sum(own) if own else lower

    for r in out:
        assert math.isclose(r.score, sum(math.log10(probability(g)) for g in grams(r.text)), rel_tol=1e-9)


def test_language_model_of_nothing(odd_documents):
    model = kneser_ney.train(odd_documents.limit(0))
    row = kneser_ney.score_texts(odd_documents.filter("text = 'word'"), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (2, 0, 0.0)


def test_lost_arrays_are_an_error(odd_documents, tmp_path):
    model = kneser_ney.train(odd_documents.filter("doc_id % 7 != 2"), folder=str(tmp_path / "model"))
    elsewhere = model._replace(folder=str(tmp_path / "not mounted here"))
    with pytest.raises(Exception, match="No such file"):
        kneser_ney.score_texts(odd_documents, elsewhere).collect()


def test_graph_search_finds_the_nearest(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    points = centres[rng.integers(0, 30, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    points[100:1500] = points[7]  # very many equal vectors
    points[1500:1504] = points[8] * 3
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    odd = [(7000, None), (7050, [0.0] * 16), (7100, [nan] * 16), (7150, [inf] * 16), (7200, [None] + [1.0] * 15), (None, rows[3][1]), rows[9]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    out = hnsw.nearest(table, table.filter("vec_id % 50 = 0"), 5).collect()
    single = points.astype(np.float32).astype(np.float64)
    length = np.linalg.norm(single, axis=1)
    found = defaultdict(dict)
    for r in out:
        assert math.isclose(r.score, single[r.query_id] @ single[r.vec_id] / length[r.query_id] / length[r.vec_id], rel_tol=1e-12)
        found[r.query_id][r.rank] = r.vec_id
    assert set(found) == set(range(0, 6000, 50))
    hits = 0
    for query, ranks in found.items():
        cosine = np.round(single @ single[query] / length / length[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(6000), -cosine))[:5]
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(ranks.values()))
    assert hits >= 0.9 * 5 * len(found)
    few = table.filter("vec_id IN (50, 51, 7000)")
    assert [(r.query_id, r.rank, r.vec_id) for r in hnsw.nearest(few, few, 5).orderBy("query_id").collect()] == [(50, 1, 51), (51, 1, 50)]
    assert hnsw.nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_toxic_documents_and_their_sentences(spark):
    # made-up insults among made-up words
    rng = random.Random(8)
    words, insults = [f"word{i}" for i in range(300)], ["grumblehead", "mudface", "sockbrain"]
    rows = []
    for i in range(1500):
        parts = [" ".join(rng.choices(words, k=rng.randint(3, 12))) for _ in range(rng.randint(2, 12))]
        toxic = int(i % 6 == 0)
        if toxic:
            at = rng.randrange(len(parts))
            parts[at] += " " + rng.choice(insults).title() + " " + rng.choice(words)
        rows.append((i, ". ".join(parts), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, ""), (None, "x"), rows[1][:2]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9999, 1), (None, 1), (3, None), (1, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") % 5 != 0)
    out = toxicity.score_toxicity(docs, model).collect()
    right = [r.predicted == rows[r.doc_id][2] for r in out if r.doc_id is not None and r.doc_id < 1500 and r.doc_id % 5 == 0]
    assert len(out) == 1504 and sum(right) >= 0.97 * len(right)
    assert all(r.score < 0.5 and not r.sentences for r in out if not r.text)
    located = [(r.text.encode()[s.start:s.end].decode().lower(), r) for r in out if r.predicted for s in r.sentences]
    assert sum(any(w in text for w in insults) for text, _ in located) >= 0.95 * len(located) > 100
    untaught = toxicity.train(docs, labels.limit(0), F.lit(True))
    assert toxicity.score_toxicity(docs.limit(0), untaught).count() == 0
    assert all(r.score < 0.5 and not r.predicted and not r.sentences for r in toxicity.score_toxicity(docs, untaught).collect())


def response(body, headers=(), record_id="<urn:uuid:1>", kind="response"):
    http = b"HTTP/1.1 200 OK\r\n" + b"".join(h + b"\r\n" for h in headers) + b"\r\n" + body
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/b/c\r\n"
            f"WARC-Date: 2024-05-01T00:00:00Z\r\nContent-Length: {len(http)}\r\n\r\n").encode() + http + b"\r\n\r\n"


def test_archive_derivatives_refer_to_their_source(spark):
    page = "<title>T &amp; t</title><script>no()</script><p>One<b>two</b> <!-- no --> é<p>three<a href='../x?a=1&amp;b'>four</a>".encode()
    packed = gzip.compress(page, mtime=0)
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (packed[:40], packed[40:])) + b"0\r\n\r\n"
    records = [response(page, [b"Content-Type: text/html; charset=utf-8"], "<urn:uuid:1>"),
               response(chunked, [b"Content-Type: text/html", b"Transfer-Encoding: chunked", b"Content-Encoding: gzip"], "<urn:uuid:2>"),
               response(b"\x89PNG", [b"Content-Type: image/png"], "<urn:uuid:3>"), response(b"", [], "<urn:uuid:4>"),
               response(b"", kind="request"), None, b"", b"no record"]
    table = spark.createDataFrame([(r, "clash") for r in [*records, records[0]]], "record binary, type string")
    out = warc.derivatives(table).collect()
    assert Counter((r.refers_to, r.type) for r in out) == Counter({
        ("<urn:uuid:1>", "metadata"): 2, ("<urn:uuid:1>", "conversion"): 2, ("<urn:uuid:2>", "metadata"): 1, ("<urn:uuid:2>", "conversion"): 1,
        ("<urn:uuid:3>", "metadata"): 1, ("<urn:uuid:4>", "metadata"): 1, ("<urn:uuid:4>", "conversion"): 1})
    assert len({r.record_id for r in out}) == 7
    for r in out:
        parsed = warc.parse_message(bytes(r.record))
        block = parsed.body[:int(parsed.get("Content-Length"))]
        assert parsed.body == block + b"\r\n\r\n" and r.block_digest == warc.digest(block) == parsed.get("WARC-Block-Digest")
        assert (parsed.get("WARC-Refers-To"), parsed.get("WARC-Date")) == (r.refers_to, "2024-05-01T00:00:00Z") and r.payload_digest
        if r.refers_to in ("<urn:uuid:1>", "<urn:uuid:2>"):
            if r.type == "conversion":
                assert block.decode() == "T & t\nOnetwo é\nthreefour"
            else:
                assert json.loads(block)["html"] == {"title": "T & t", "links": ["http://a.example/x?a=1&b"]}
    assert warc.derivatives(table.limit(0)).count() == 0
