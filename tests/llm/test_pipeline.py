"""The whole corpus pipeline over a small table that the test makes up."""

import random

import corpus_pipeline

VOICES = {
    "en": "the of and a to in is was that for it with as on be at by this had not are but from or have an they which".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat".split(),
}


def test_pipeline_keeps_documents_without_an_id_and_with_a_shared_one(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        doc_id = None if i % 20 == 3 else 5 if i % 20 == 4 else i
        rows.append((doc_id, " ".join(rng.choice(VOICES[lang]) + rng.choice(["", "s", "en"]) for _ in range(80)), lang, ("web", None)[i % 3 == 0], i))
    rows += [(500 + i, rows[i][1], rows[i][2], "web", 1000 + i) for i in range(10)]  # exact copies go
    rows += [(600, None, None, None, 2000), (601, "", "en", "web", 2001), (602, "12 34", None, "web", 2002)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, `row.no` int").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "row.no"]
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r["row.no"] for r in docs.collect()}
    assert kept["language"] == {r[4] for r in rows[:-3]}
    assert len(kept["near_duplicates"]) == 120 and len(kept["repeated_passages"]) == 120
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() >= len(kept["mix"])
