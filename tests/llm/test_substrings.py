import random

import quillstock.llm.substrings as substrings
from quillstock.llm.substrings import LENGTH, remove_repeated


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[bytes, int]]:
    """Every window against all earlier ones."""
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        spans = 0
        for i in range(len(data) - LENGTH + 1):
            window = data[i : i + LENGTH]
            if window in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g), spans
    return out


def corpus() -> list[tuple[int, str | None]]:
    # Made-up texts that share passages of many lengths, repeat themselves, or are periodic.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefé", k=rng.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(rng.randint(12, 60)) for _ in range(12)]
    rows: list[tuple[int, str | None]] = [
        (i, " ".join(rng.choice([prose(rng.randint(1, 30)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 40) :]]) for _ in range(4)))
        for i in range(150)
    ]
    rows += [(200, None), (201, ""), (202, "short"), (203, "a" * 99), (204, "a" * 260), (205, "xy" * 70), (206, "b" + "xy" * 51 + "c"), (207, "a" * 101)]
    rows += [(208, rows[3][1]), (209, (rows[4][1] or "")[1:]), (210, "abcdefg" * 40 + prose(20) + "abcdefg" * 30)]
    return rows


def found(spark, rows: list) -> dict[int, tuple[bytes, int]]:
    result = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    return {row.doc_id: (bytes(row.kept), len(row.removed)) for row in result}


def test_matches_comparison_of_all_windows(spark):
    rows = corpus()
    assert found(spark, rows) == expected(rows)


def test_crowded_anchors(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWDED", 3)
    rows = corpus()
    assert found(spark, rows) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    text = "the same made-up words " * 3 + "and then something that goes on for a while without any repeats at all"
    rows = [(None, text), (1, text), (1, text), (2, "x")]
    result = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(row.kept) for row in result) == [0, 0, 1, len(text)]
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
