import random

import pytest

WORDS = ["the", "of", "and", "Stone", "river", "é", "ÉTÉ", "x1", "don't", "a,b", "日本", "end."]


def random_text(rng, words, vocabulary=WORDS, glue=(" ", " ", " ", "\n", "\t ", "  ")):
    return "".join(rng.choice(vocabulary) + rng.choice(glue) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: copies, near copies, shared passages, and nulls, empty texts, repeated ids and rows."""
    rng = random.Random(5)
    many = [f"w{i}" for i in range(400)]
    passage = random_text(rng, 45, many, (" ",))
    base = random_text(rng, 160, many)
    texts = [random_text(rng, rng.choice([1, 3, 25, 80, 200]), many) for _ in range(40)]
    texts += [base] * 5
    for _ in range(14):
        words = base.split(" ")
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = rng.choice(many)
        texts.append(" ".join(words))
    texts += [f"{random_text(rng, 30, many)}{passage}{random_text(rng, rng.randint(0, 30), many)}" for _ in range(8)]
    texts += [passage + passage, "a " * 300, "a " * 300 + "b", "w1 " * 60, None, "", " \n\t ", " ", "word", "Word", "w1 w2 w3", "W1 w2\nw3"]
    texts += [random_text(rng, 30_000, WORDS), "x" * 300_000, "#$% " * 30]
    rows = [(i * 7 % 101, text) for i, text in enumerate(texts)]
    rows += [rows[3], rows[50], (rows[4][0], "another text under an id that is taken"), (None, base), (None, None), (None, passage)]
    rows = [(doc_id, text, "lang", len(text or ""), doc_id) for doc_id, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, kept int, id long").repartition(5)
