import math
import random
import re
from collections import Counter

import pytest

from quillstock.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    counts = {doc_id: Counter(terms(text)) for doc_id, text in docs}
    sizes = {doc_id: sum(c.values()) for doc_id, c in counts.items()}
    n, total = sum(size > 0 for size in sizes.values()), sum(sizes.values())
    holding = Counter(term for c in counts.values() for term in c)
    found = set()
    for item_id, text in items:
        scores = {}
        for doc_id, c in counts.items():
            for term in terms(text):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    m = 25 + 75 * sizes[doc_id] * n // total
                    scores[doc_id] = scores.get(doc_id, 0) + weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:k]
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("chars_at_once", [search.CHARS_AT_ONCE, 100])
def test_equals_scoring_of_all_documents(spark, monkeypatch, chars_at_once):
    monkeypatch.setattr(search, "CHARS_AT_ONCE", chars_at_once)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ["Der", "x", "İé", "7", "ou"] for b in range(12)]

    def text(most: int) -> str:
        return rng.choice([" ", ", ", "\n", "-"]).join(rng.choice(words[: rng.choice([5, 60])]) for _ in range(rng.randint(1, most)))

    docs = [text(rng.choice([3, 30, 400])) for _ in range(300)]
    docs += [docs[0]] * 25 + [None, "", "...", "x1 " * 50_000]
    docs = list(enumerate(docs))
    items = [(i, text(20)) for i in range(12)] + [(100, None), (101, ""), (102, "nowhere"), (103, "x1 X1 x1")]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n int, m int").repartition(4)
    found = search.search(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(row) for row in found.collect()} == brute_force(docs, items, search.BEST)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).collect() == []
    assert search.search(docs, items).count() == 1
