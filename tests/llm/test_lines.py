import random

from quillstock.llm.lines import MIN_NEAR_WORDS, remove_repeated


def word_apart(a: list[str], b: list[str]) -> bool:
    """Whether putting in, taking out or replacing one word makes the lines equal."""
    a, b = sorted((a, b), key=len)
    if len(a) < MIN_NEAR_WORDS or len(b) - len(a) > 1:
        return False
    places = range(len(b))
    return any((a[:i] + a[i + 1 :] if len(a) == len(b) else a) == b[:i] + b[i + 1 :] for i in places)


def words_of(line: str) -> list[str]:
    """Made-up lines are either words with spaces or Chinese characters without any."""
    return line.split(" ") if line.isascii() else [*line]


def expected(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    """Every line against every earlier one."""
    seen: list[str] = []
    out = {}
    for doc_id, text in sorted(rows):
        if text is None:
            out[doc_id] = None
            continue
        kept = []
        for line in text.split("\n"):
            repeats = line.strip() and any(line == s or word_apart(words_of(line), words_of(s)) for s in seen)
            if not repeats:
                kept.append(line)
            if line.strip():
                seen.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def edited(words: list[str], rng: random.Random, new: list[str]) -> list[str]:
    words = [*words]
    for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3])):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [rng.choice(new)], [words[i], rng.choice(new)], [words[i]] * 2])
    return words


def test_matches_comparison_of_all_pairs(spark):
    # Made-up lines over few words, so that many differ in a few of them.
    rng = random.Random(5)
    letters, signs = ["a", "b", "cd", ""], [*"天地人"]
    base = [(rng.choices(new, k=rng.randint(6, 16)), new, joint) for new, joint in ((letters, " "), (signs, "")) for _ in range(20)]

    def line() -> str:
        words, new, joint = rng.choice(base)
        return joint.join(edited(words, rng, new))

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 6)))) for i in range(120)]
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "short"), (1004, "short\nshorn\n\tshort")]
    long = [str(i) for i in range(20000)]
    rows += [(1005, " ".join(long)), (1006, " ".join([*long[:9000], "new", *long[9000:]])), (1007, " ".join(reversed(long)))]
    found = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    wanted = expected(rows[:-3]) | {1005: rows[-3][1], 1006: "", 1007: rows[-1][1]}
    assert {row.doc_id: row.text for row in found.collect()} == wanted


def test_odd_rows(spark):
    # Repeated rows are one document; a null id comes first; clashing columns are replaced, others kept.
    rows = [(None, "the very same line of text", 1, "a"), (1, "the very same line of text\nown", 1, "b"), (2, "own words", 1, "c"), (2, "own words", 1, "c")]
    found = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string, n_lines int, line string"))
    assert found.columns == ["doc_id", "text", "line", "n_lines", "n_removed"]
    assert sorted(((r.doc_id or 0), r.text, r.line, r.n_removed) for r in found.collect()) == [
        (0, "the very same line of text", "a", 0), (1, "own", "b", 1), (2, "own words", "c", 0), (2, "own words", "c", 0),
    ]


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copy_with_a_changed_word_goes(spark):
    # Made-up text.
    line = "the river boats leave the old harbour every morning at {} and come back before the evening bells"
    found = remove_repeated(spark.createDataFrame([(1, line.format("nine")), (2, line.format("five"))], "doc_id long, text string"))
    assert [row.n_removed for row in found.orderBy("doc_id").collect()] == [0, 1]
