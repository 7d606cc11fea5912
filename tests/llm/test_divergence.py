import random
import re
from collections import Counter

import pytest

from quillstock.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs):
    docs = [(TERM.findall((text or "").translate(LOWER)), lang or "", source or "") for text, lang, source in docs]
    found = set()

    def rank(lang, source, part, values, most):
        order = sorted((-value, item.encode()) for item, value in values.items())[:most]
        found.update((lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(order, 1))

    for lang in {lang for _, lang, _ in docs}:
        holding = Counter(term for terms, of, _ in docs if of == lang for term in set(terms))
        kept = {term for term, n in holding.items() if n >= 3}
        counts = {source: Counter() for _, of, source in docs if of == lang}
        for terms, of, source in docs:
            if of == lang:
                counts[source].update(term for term in terms if term in kept)

        def shares(count):
            total = sum(count.values())
            return {term: 1 + 10**9 * (count[term] + 1) // (total + len(kept)) for term in kept}

        all_shares = {source: shares(count) for source, count in counts.items()}
        of_lang = shares(sum(counts.values(), Counter()))
        for source, p in all_shares.items():
            others = {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in all_shares.items() if o != source}
            rank(lang, source, "pair", others, None)
            more = {t: (p[t] - of_lang[t]) ** 2 // of_lang[t] for t in kept if counts[source][t] and p[t] > of_lang[t]}
            rank(lang, source, "term", more, 200)
    return found


@pytest.mark.parametrize("sources_at_once, block_bytes", [(32, 1 << 24), (2, 3000)])
def test_equals_all_pairs_over_all_terms(spark, monkeypatch, sources_at_once, block_bytes):
    monkeypatch.setattr(divergence, "SOURCES_AT_ONCE", sources_at_once)
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ["Der", "x", "İé", "ou", "é é"] for b in "abcdefghijklmnopqrstuvwxyzßµ"] + ["12", "a1b"]
    docs = []
    for _ in range(400):
        source = rng.choice("aaaaaabcdefg")
        own = words[ord(source) % 5 * 20 :] if rng.random() < 0.5 else words
        docs.append((" ".join(rng.choice(own) for _ in range(rng.randint(1, 40))), rng.choice(["en", "en", "de", None]), source))
    docs += [docs[0]] * 5 + [(None, "en", None), ("", "fr", "a"), ("once", "fr", "b"), ("", "it", "a"), (None, "en", "ß"), ("xa " * 9000, "de", "b")]
    rows = spark.createDataFrame([(*doc, "clash") for doc in docs], "text string, lang string, source string, block string").repartition(3)
    found = divergence.divergences(rows)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(row) for row in found.collect()]
    assert set(found) == brute_force(docs)
    assert len(found) == len(set(found))


def test_no_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
