import numpy as np
import xxhash

from quillstock.llm import embeddings, simhash
from quillstock.llm.components import components


def reached(near: np.ndarray, ids: np.ndarray) -> list[int]:
    """The lowest id that each row reaches over all pairs."""
    label = ids.copy()
    while True:
        lower = np.where(near, label[None, :], ids.max() + 1).min(axis=1)
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_fingerprint_takes_the_majority_of_shingle_bits():
    text = "One\ttwo  ÜBER three\u00a0four one two ÜBER"
    words = ["one", "two", "Über", "three\u00a0four", "one", "two", "Über"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == bits
    assert simhash.fingerprint("A b") % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_equal_comparison_of_all_pairs(spark, monkeypatch):
    # Dense clusters of fingerprints, so that blocks have to be split several times.
    monkeypatch.setattr(simhash, "LARGE_BLOCK", 40)
    rng = np.random.default_rng(2)
    values = [int(center) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for center in rng.integers(0, 2**63, 6) for _ in range(120)]
    bits = np.unique(np.array([*values, 0, 2**64 - 1], np.uint64))
    found = spark.createDataFrame([(int(v),) for v in bits.view(np.int64)], "fingerprint long")
    linked = {row.node: row.component for row in components(simhash.linked(found, 3)).collect()}
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    expected = reached(near, bits.view(np.int64))
    assert [linked.get(int(v), int(v)) for v in bits.view(np.int64)] == expected


def test_one_of_similar_documents_stays(spark):
    # Made-up documents; the ids 3, 4 and the null one are copies.
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(3, text, 1), (4, text.upper(), 2), (None, text, 3), (7, "other words entirely", 4), (8, None, 5), (9, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    assert sorted(row.component for row in simhash.keep_one(docs).collect()) == [1, 3, 4, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_path_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_vectors_equal_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 100)
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", 128)
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((60, 70))
    vectors = np.repeat(centers, 10, axis=0) + 0.2 * rng.standard_normal((600, 70))
    vectors = np.concatenate([vectors, vectors[:5], centers[:1] * 3 + 0.01 * rng.standard_normal((250, 70))]).astype(np.float32)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 70), (9003, [float("nan")] * 70), (9004, [None] + [1.0] * 69), (9005, []), (9006, [float("inf")] * 70)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = {row.vec_id: row for row in embeddings.near_duplicates(frame).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_found_with_the_planes_of_a_large_table(spark, monkeypatch):
    rng = np.random.default_rng(6)
    one, other = np.linalg.qr(rng.standard_normal((600, 64, 2)))[0].transpose(2, 0, 1)
    vectors = np.concatenate([one, 0.901 * one + np.sqrt(1 - 0.901**2) * other])
    frame = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", len(vectors) / 2**15)  # as for 8 million vectors
    assert embeddings.near_duplicates(frame).where("n_links > 0").count() >= 0.92 * len(vectors)


def test_all_pairs_are_compared_where_planes_would_part_them(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.1])], "vec_id long, embedding array<double>")
    assert [row.n_links for row in embeddings.near_duplicates(frame, -1.0).orderBy("vec_id").collect()] == [2, 2, 2]
