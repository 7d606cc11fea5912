import random

from quillstock.operators.matching import GENERIC_TOKENS, SET_TOKENS, match_texts


def _expected(text, names):
    """The staged rule, name by name."""
    if text in names:
        return text, "exact"
    words = set(text.split()) - set(GENERIC_TOKENS)
    inside = [n for n in names if words and (n in text or text in n)]
    if inside:
        return inside[0], "contains"
    shared = [len(words & set(n.split()) - set(GENERIC_TOKENS)) for n in names]
    best = [n for n, k in zip(names, shared) if k == max(shared) > 0]
    return (best[0], "tokens") if len(best) == 1 else None


def _match(spark, texts, names):
    catalog = spark.createDataFrame(list(enumerate(names, start=1)), "item_pos long, item_name string")
    return match_texts(spark.createDataFrame([(t,) for t in texts], "t string"), catalog)


def test_matches_follow_the_staged_rule(spark):
    # Made-up names and texts, some with more words than are compared as sets.
    rng = random.Random(5)
    words = ["red", "blue", "card", "cards", "a4", "paper", "no.", "cups", "tall", "x", *(f"w{i}" for i in range(12))]
    phrase = lambda most: " ".join(rng.sample(words, rng.randint(1, most)))
    names = list(dict.fromkeys(phrase(4) for _ in range(60))) + [phrase(len(words)) for _ in range(8)]
    texts = {phrase(5) for _ in range(300)} | {phrase(len(words)) for _ in range(40)} | {"ard", "d", "the paper", "nothing"}
    assert any(len(t.split()) > SET_TOKENS + 2 for t in texts)
    got = {r["t"]: (r["item_name"], r["match_stage"]) for r in _match(spark, texts, names).collect()}
    assert got == {t: found for t in texts if (found := _expected(t, names))}
    assert {stage for _, stage in got.values()} == {"exact", "contains", "tokens"}


def _most_rows(node):
    """The largest number of rows that any step of an executed plan gave out."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _most_rows(node.executedPlan())
    rows = node.metrics().get("numOutputRows")
    below = [node.plan()] if kind.endswith("QueryStageExec") else [node.children().apply(i) for i in range(node.children().size())]
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, below)])


def test_a_word_in_every_name_forms_no_pairs(spark):
    n = 1500
    names = [f"card no. {i}" for i in range(n)]
    matches = _match(spark, [f"no. {i} card" for i in range(n)], names)
    assert len(matches.collect()) == n
    assert _most_rows(matches._jdf.queryExecution().executedPlan()) < n * n / 10


def test_texts_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    from pyspark.sql import functions as F

    from quillstock.operators import matching

    monkeypatch.setattr(matching, "TASK_TEXTS", 5)
    names = spark.createDataFrame([(i, f"card no{i}") for i in range(40)], "item_pos long, ln string")
    texts = spark.createDataFrame([(f"no{i} large card", ["card", "large", f"no{i}"]) for i in range(40)], "t string, toks array<string>")
    found = matching._most_shared(texts, names, matching.GENERIC_TOKENS).withColumn("task", F.spark_partition_id()).collect()
    assert {r.t: r.item_pos for r in found} == {f"no{i} large card": i for i in range(40)}
    assert len({r.task for r in found}) > 3


def test_sets_of_words_are_never_broadcast(spark):
    from quillstock.operators import matching

    # Few texts, whose estimated size is small, with 1,023 sets of words each.
    words = [f"w{i}" for i in range(SET_TOKENS)]
    names = spark.createDataFrame([(i, " ".join(words[i:])) for i in range(SET_TOKENS)], "item_pos long, ln string")
    texts = spark.createDataFrame([(" ".join(words), words)], "t string, toks array<string>")
    found = matching._most_shared(texts, names, matching.GENERIC_TOKENS)
    assert [r.item_pos for r in found.collect()] == [0]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [set#" in line]
    assert joins
    assert not [line for line in joins if "BroadcastHashJoin" in line]
