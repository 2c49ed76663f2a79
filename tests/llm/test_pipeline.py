"""All stages of the corpus pipeline on a few documents, made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

rnd = random.Random(8)
WORDS = ["".join(rnd.choice("abcdefghilmnoprstu") for _ in range(rnd.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def test_each_stage_drops_what_it_should_and_nothing_else(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    clean = {i: prose(rnd.randint(80, 900)) for i in range(30)}
    shared, leaked, base = prose(60), prose(30), prose(500)
    texts = dict(clean)
    texts |= {i: f"{prose(90)} {shared} {prose(90)}" for i in range(40, 44)}
    texts |= {50: base, 51: base, 52: base, 60: f"{prose(200)} {leaked} {prose(200)}", 70: "spam " * 400, 71: "", 72: None}
    rows = [(i, t, "mine", i, "x") for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, repeats string, __row long, source string")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema == documents.schema, name
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == set(texts) - {70, 71, 72}
    assert set(kept["SimHash near-dedup"]) == set(texts) - {70, 71, 72, 51, 52}
    cut = kept["suffix-array dedup"]
    assert all(cut[i].text == t for i, t in clean.items())
    assert all(shared not in cut[i].text and len(cut[i].text) > 400 for i in range(40, 44))
    assert set(kept["benchmark decontamination"]) == set(cut) - {60}
    assert all((r.repeats, r["__row"]) == ("mine", r.doc_id) for r in cut.values())

    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(cut) - {60}
