"""Each operator against a plain version of what it states, on documents with every odd case."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, jaccard, packing, repetition, sharding, substring

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = "\x20\x09-\x0D"


def texts_of(df):
    return [(row.doc_id, row.text) for row in df.select("doc_id", "text").collect()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def order(doc_id):
    return (doc_id is None, doc_id or 0)


@pytest.fixture(scope="module")
def empty(odd_documents):
    return odd_documents.limit(0)


def test_slots_balance_bytes_and_number_rows(odd_documents, empty, tmp_path):
    rows = sharding.shard_records(odd_documents, 4, str(tmp_path / "map"), slots=64).collect()
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts_of(odd_documents))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    assert sharding.shard_records(empty, 4, str(tmp_path / "none"), slots=64).count() == 0


def test_rebalancing_moves_few_slots(spark, tmp_path):
    import numpy as np
    sizes = np.random.default_rng(1).integers(1, 1000, 2000)
    before = sharding.assign_slots(sizes, 8)
    loads = np.bincount(before, weights=sizes)
    assert loads.max() - loads.min() <= sizes.max()
    after = sharding.rebalance(before, sizes, 9)
    loads = np.bincount(after, weights=sizes, minlength=9)
    assert loads.max() - loads.min() <= 0.011 * loads.mean() + sizes.min()
    assert (before != after).mean() < 0.2
    sharding.save_map(spark, before, str(tmp_path), 1)
    sharding.save_map(spark, after, str(tmp_path), 2)
    assert [r.shard for r in sharding.load_map(spark, str(tmp_path)).orderBy("virtual_slot").collect()] == after.tolist()
    assert [r.shard for r in sharding.load_map(spark, str(tmp_path), 1).orderBy("virtual_slot").collect()] == before.tolist()


def test_similar_groups_equal_all_pairs(odd_documents, empty):
    for like in (jaccard.Similarity(4, 85), jaccard.Similarity(5, 80)):
        docs = texts_of(odd_documents)
        sets = []
        for _, text in docs:
            words = WORD.findall(lower(text))
            n = like.words
            sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
        group = list(range(len(docs)))
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= like.percent * len(a | sets[j]) and group[i] != group[j]:
                    old = group[i]
                    group = [group[j] if g == old else g for g in group]
        names = {g: min((d for d, h in zip([d for d, _ in docs], group, strict=True) if h == g and d is not None), default=None) for g in group}
        want = Counter((d, len(s), names[g] if s else d) for (d, _), s, g in zip(docs, sets, group, strict=True))
        assert len(set(group)) < len(group) - 15
        assert Counter(map(tuple, jaccard.similar_groups(odd_documents, like).collect())) == want
    assert jaccard.similar_groups(empty).count() == 0


def test_repeated_passages_equal_window_by_window(odd_documents, empty):
    docs = texts_of(odd_documents)
    first = {}
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        for at in range(len(words) - 19):
            key = tuple(words[at:at + 20])
            first[key] = min(first.get(key, (order(doc_id), at)), (order(doc_id), at))
    want = Counter()
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            if first[tuple(words[at:at + 20])] < (order(doc_id), at):
                gone.update(range(at, at + 20))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    out = substring.remove_repeats(odd_documents, with_text=True).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in out) == want
    assert sum(r.n_removed for r in out) > 1000
    for r in out:
        assert hashlib.sha256(" ".join(WORD.findall(r.kept_text)).encode()).hexdigest() == r.kept_sha256
        assert sum(s.end - s.start for s in r.removed) == r.n_removed
    assert substring.remove_repeats(empty).count() == 0


def test_repetition_figures(odd_documents, empty):
    want = Counter()
    for doc_id, text in texts_of(odd_documents):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)] += 1
    out = repetition.repetition_rules(odd_documents).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in out) == want
    assert not any(r.kept and r.base_failed for r in out) and any(r.kept for r in out)
    assert {"score", "id"} <= set(out[0].asDict()) and repetition.repetition_rules(empty).count() == 0


def test_packed_pieces_hold_every_token_once(odd_documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = Counter()
    for doc_id, text in texts_of(odd_documents):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.update((doc_id, at // 512, at, tuple(ids[at:at + 512])) for at in range(0, len(ids), 512))
    rows = packing.pack(odd_documents, path, capacity=512, group_tokens=20_000, with_ids=True).collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in rows) == want
    assert all(r.length == len(r.ids) for r in rows)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        ends = [0, *(a + b for a, b in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 512
    assert len(places) <= sum(r.length for r in rows) / 512 * 1.02 + 4
    assert packing.pack(empty, path).count() == 0


def test_best_fit_takes_the_tightest_bin():
    import numpy as np
    rng = np.random.default_rng(3)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 400)
        room, want = [], {}
        for i in np.argsort(-lengths, kind="stable"):
            fits = [r for r in room if r >= lengths[i]]
            best = min(fits, default=capacity)
            want[i] = capacity - best
            if fits:
                room.remove(best)
            room.append(best - lengths[i])
        bins, offsets = packing.best_fit_decreasing(lengths, capacity)
        assert len(set(bins)) == len(room) and [want[i] for i in range(400)] == offsets.tolist()


def test_byte_tokens_round_trip(odd_documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encoding = bpe.load_encoding(file.read())
    want = Counter((d, tuple(encoding.encode_ordinary(t or "")), hashlib.sha256((t or "").encode()).hexdigest()) for d, t in texts_of(odd_documents))
    out = bpe.tokenize(odd_documents, path).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded_sha256) for r in out) == want
    assert all(r.n_tokens == len(r.ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest() for r in out)
    assert bpe.tokenize(empty, path).count() == 0


def test_long_texts_are_cut_only_between_matches():
    import random
    rng = random.Random(2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoding: tiktoken.Encoding = bpe.load_encoding(file.read())
    parts = [" ", "  ", "\n", "\n\n ", "　", "\x1c", "'s", "'", "ab", "é", "12", "!?", "\x85", " " * 5000, "\t" * 4100]
    for size in (1, 7, 100, 3000):
        for _ in range(60):
            text = "".join(rng.choices(parts, [9] * 13 + [1] * 2, k=120))
            assert bpe.encode(encoding, text, size) == encoding.encode_ordinary(text)
    assert encoding.decode(bpe.encode(encoding, "a" + " " * 1_500_000 + "b")) == "a" + " " * 1_500_000 + "b"


def test_columns_named_like_results(odd_documents):
    assert repetition.repetition_rules(odd_documents.withColumn("n_words", F.lit("x"))).schema["n_words"].dataType.simpleString() == "bigint"
