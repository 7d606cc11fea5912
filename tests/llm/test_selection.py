import random

import pytest

from quillstock.llm import lines, mixing, toxicity


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(sizes, mixing.cyclic_weights(sizes)).collect()}
    # Weights 5, 2, 1, 5: "a", the null source and "b" fill up at three times their size; "c" takes the rest.
    assert found == pytest.approx({"a": 30, "b": 300, "c": 600, None: 270})


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)) if i % 50 else None, rng.choice(["a", "a", "a", "b", None]), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mixing.schedule(docs).toPandas()
    assert (plan.copies <= 3).all() and len(plan) == len(rows)
    for _, source in plan.groupby("source", dropna=False):
        assert abs((source["size"] * source.copies).sum() - source.target.iloc[0]) <= 30
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing.schedule(docs).toPandas().sort_values("doc_id").copies.tolist() == plan.sort_values("doc_id").copies.tolist()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_held_out_documents_are_told_apart(spark):
    # Made-up words; two of them stand for insults.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    docs, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(20, 80))
        toxic = int(i % 6 == 0)
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["zzblurk", "zzgromp"])
        docs.append((i, " ".join(text)))
        labels.append((i, toxic))
    docs += [(None, "plain"), (5000, None), (5001, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = [row for row in toxicity.score(frame, marks).collect()]
    assert len(found) == len(docs) and all(0 <= row.score <= 1 for row in found)
    known = dict(labels)
    tested = [row for row in found if row.held_out and row.doc_id in known]
    assert sum(row.predicted == known[row.doc_id] for row in tested) >= 0.97 * len(tested) > 100
    # Without labels of both kinds nothing can be told apart.
    assert {row.score for row in toxicity.score(frame, marks.where("toxic = 0")).collect()} == {0.0}
    assert toxicity.score(frame.limit(0), marks.limit(0)).count() == 0


def test_no_column_clashes_with_those_of_the_operators(spark):
    names = ["_id", "_source", "_hash", "_lines", "_removed", "_time", "_copies", "doc", "line", "size"]
    line = "The same line stands in both of these documents."
    rows = [(i, f"{line}\nnumber {i}", "a", *range(len(names))) for i in (1, 2)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    kept = lines.remove_repeated(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {tuple(row) for row in kept.collect()} == {(*rows[0], 2, 0), (2, "number 2", "a", *range(len(names)), 2, 1)}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {tuple(row) for row in mixed.collect()} == set(rows)
