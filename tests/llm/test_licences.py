from quillstock.llm.licences import scan, whole_texts


def test_own_licence_and_nearest_folder(spark):
    # Made-up files.
    rows = [
        ("LICENSE", "All rights reserved."),
        ("a/COPYING", "Some words\nReleased under the MIT License.\n"),
        ("a/b/c/code.py", "no statement here"),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        ("ab/x.txt", "the MIT people released a report under the bridge and it has nothing to do with any license at all"),
        ("a/b/d/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        ("a/b/d/e/f.txt", None),
        ("a/b/g.txt", ""),
        (None, "Licensed under CC BY-SA 4.0"),
        (None, "nothing"),
    ]
    found = scan(spark.createDataFrame(rows[:8], "path string, text string"))
    got = {row.path: (row.licence, row.licence_from) for row in found.collect()}
    assert got == {
        "LICENSE": ("proprietary", "LICENSE"),
        "a/COPYING": ("MIT", "a/COPYING"),
        "a/b/c/code.py": ("MIT", "a/COPYING"),
        "a/b/own.py": ("Apache-2.0", "a/b/own.py"),
        "ab/x.txt": ("proprietary", "LICENSE"),
        "a/b/d/LICENSE.txt": ("CC-BY-NC-4.0", "a/b/d/LICENSE.txt"),
        "a/b/d/e/f.txt": ("CC-BY-NC-4.0", "a/b/d/LICENSE.txt"),
        "a/b/g.txt": ("MIT", "a/COPYING"),
    }
    lone = scan(spark.createDataFrame(rows[8:9], "path string, text string")).collect()
    assert [(row.licence, row.licence_from) for row in lone] == [("CC-BY-SA-4.0", None)]


def test_empty_table_and_clashing_columns(spark):
    assert scan(spark.createDataFrame([], "path string, text string")).count() == 0
    rows = spark.createDataFrame([("x", "plain", "mine", 1)] * 2, "path string, text string, licence string, best int")
    assert [tuple(row) for row in scan(rows).collect()] == [("x", "plain", 1, None, None, None)] * 2


def test_whole_licences_headers_and_statements_in_paragraphs(spark):
    # Made-up files around stored licence texts.
    whole = {}
    for licence, text in whole_texts():
        whole.setdefault(licence, []).append(text)
    rows = [(f"{licence}/{number}/LICENSE", "Copyright 2020 Someone. All rights reserved.\n\n" + text, licence) for licence, texts in whole.items() for number, text in enumerate(texts)]
    header = next(text for text in whole["GPL-2.0"] if len(text) < 2000)
    rows += [
        ("code.c", "/* code.c\n * " + " ".join(header.split()).replace(", ", ",\n * ") + " */\nint main() {}", "GPL-2.0"),
        ("about.txt", "many plain words about a book " * 20 + "which is licensed under CC BY-SA 4.0. " + "and more plain words " * 20, "CC-BY-SA-4.0"),
        ("GPL-3.0/0/part.py", "plain", "GPL-3.0"),
        ("plain.txt", "the software is free of charge and the terms of the work are in the book", None),
    ]
    found = scan(spark.createDataFrame([row[:2] for row in rows], "path string, text string"))
    assert {row.path: row.licence for row in found.collect()} == {path: licence for path, _, licence in rows}
