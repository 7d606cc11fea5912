import random

import corpus_pipeline
from quillstock.llm import bpe


def test_clean_documents_stay_and_toxic_and_repeated_text_goes(spark, tmp_path):
    # Made-up words; one of them stands for an insult.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(600)]
    toxic = set(range(0, 300, 6))
    texts = {i: " ".join([*rng.choices(words, k=40), *["zzblurk"] * (i in toxic)]) for i in range(300)}
    shared = "this line stands word for word in two of the documents"
    rows = texts | {1: f"{texts[1]}\n{shared}", 2: f"{texts[2]}\n{shared}", 1001: texts[1], 1003: texts[3], 1004: None, 1005: ""}
    docs = [(i, text, "en", "books", len(text or "")) for i, text in rows.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "source", "n_tokens", "ids"]
    found = {row.doc_id: row.decoded.replace(" ", "").replace("</w>", "") for row in bpe.decode(tokens).collect()}
    assert tokens.count() == len(found)
    assert found.keys().isdisjoint({1001, 1003, 1004, 1005})
    assert len(found.keys() & toxic) <= 1 and len(texts.keys() - toxic - found.keys()) <= 3
    joined = shared.replace(" ", "")
    assert joined in found[1] and joined not in found[2]
