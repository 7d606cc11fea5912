import hashlib

from pyspark.sql import functions as F

from quillstock.llm.fingerprints import as_text, edited_paragraphs, likeness, splice_with_next, with_tree


def test_edited_text_takes_the_start_of_the_next_document(spark):
    rows = [(1, "abcde"), (2, None), (5, "Ünïcode text."), (9, "x"), (None, "last of all"), (5000, "y" * 400)]
    found = splice_with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    order = [5000, 9, 5, 2, 1, None]
    texts = {i: t or "" for i, t in rows}
    for row in found:
        text, after = texts[row.doc_id], texts[order[(order.index(row.doc_id) + 1) % len(order)]]
        half = len(text) // 2
        assert row.edited == text[: len(text) - half] + after[:half]
        assert row.own.n_chars == len(text)
    assert len(found) == len(rows)


def test_repeated_rows_and_one_row(spark):
    found = splice_with_next(spark.createDataFrame([(1, "abcd")] * 3, "doc_id long, text string")).collect()
    assert [row.edited for row in found] == ["abab"] * 3
    assert splice_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_roots_and_branches(spark):
    # Made-up paragraphs; the second text changes one of them, the third adds one at the front.
    lines = [f"Paragraph {i}, with words. And {hashlib.md5(str(i).encode()).hexdigest()}." for i in range(60)]
    texts = ["\n".join(lines), "\n".join([*lines[:30], "Other words.", *lines[31:]]), "\n".join(["New.", *lines]), "\n".join(lines), None, ""]
    rows = with_tree(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), "text", "tree")
    a, b = rows.select(F.col("n").alias("a"), F.col("tree").alias("old")), rows.select(F.col("n").alias("b"), F.col("tree").alias("new"))
    pairs = a.join(b, F.col("a") <= F.col("b")).select(
        "a", "b", likeness(F.col("old.leaves"), F.col("new.leaves")).alias("near"), edited_paragraphs(F.col("old"), F.col("new")).alias("changed"),
        (as_text(F.col("old.root"), F.col("old.leaves")) == as_text(F.col("new.root"), F.col("new.leaves"))).alias("equal"),
    )
    found = {(r.a, r.b): r for r in pairs.collect()}
    assert {k for k, r in found.items() if r.equal} == {(i, i) for i in range(6)} | {(0, 3), (4, 5)}
    assert found[0, 1].changed == [31] and found[0, 2].changed == [1] and found[0, 3].changed == []
    assert 0.95 < found[0, 1].near < 1 and found[0, 3].near == 1 and found[4, 5].near == 1 and found[0, 4].near == 0
