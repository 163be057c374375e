"""The cleaning pipeline on a few documents made up for the test."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, id string"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ru", "so", "na"], k=rng.randint(1, 4))) for _ in range(n))


def write(spark, folder, documents, labels, items):
    rows = [(i, t, "en", "made up", len(t or ""), "clash", "clash") for i, t in documents]
    for name, table in (("documents", spark.createDataFrame(rows, DOCUMENTS)),
                        ("labels", spark.createDataFrame(labels, "doc_id long, quality int, toxic int")),
                        ("benchmark", spark.createDataFrame(items, "item_id long, text string"))):
        table.write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_drops_what_it_is_for(spark, tmp_path):
    question = prose(99, 15)
    documents = [(1, prose(1)), (1, prose(2)), (2, prose(3)), (2, prose(3)), (3, prose(3) + " end"), (4, "too short"), (5, None), (6, ""),
                 (7, f"{prose(4)} {question} {prose(5)}"), (8, prose(6) + " you are a pathetic idiot and a stupid moron you worthless scum"),
                 (None, prose(7)), (None, prose(8)), (9, "again and again " * 60), (10, prose(9, 30_000))]
    write(spark, tmp_path, documents, [], [(1, question)])
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == before.columns
        left.append((name, before.count() - docs.count()))
    assert left == [("quality", 4), ("toxicity", 1), ("near_duplicates", 2), ("decontamination", 1)]
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.decoded[:9] for r in encoded)) == sorted(prose(n)[:9] for n in (1, 2, 3, 7, 8, 9))
    assert sorted(str(r.doc_id) for r in encoded if r.doc_id not in (2, 3)) == ["1", "1", "10", "None", "None"]


def test_an_empty_corpus_passes_through(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
