"""The corpus pipeline from raw documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = columns = spark.read.parquet(f"{folder}/documents.parquet")
    # An odd row: no text, no id.
    docs = docs.union(spark.createDataFrame([(None,) * len(docs.columns)], docs.schema))
    counts = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(os.path.join(workdir, str(number)))
        docs = spark.read.parquet(os.path.join(workdir, str(number)))
        assert docs.columns == columns.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * columns.count()
    texts = [r.text.lower() for r in docs.where("text is not null").collect()]
    assert len(set(texts)) == len(texts)


def test_run_packs_what_is_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty() and not packed.isEmpty()
    assert packed.where("ids is null or length(ids) <> 4 * length").isEmpty()


def test_repeated_ids_lose_copies_only(spark):
    # Made-up texts: 1 carries a text of its own and one that 2 has too, 3 came twice.
    rows = [(1, "its own text"), (1, "a shared text"), (2, "a shared text"), (3, "came twice"), (3, "came twice"), (None, "no id"), (None, "no id")]
    left = corpus_pipeline.drop_exact_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], *rows[2:4], *rows[5:]], key=str)
    # Other spaces leave the fingerprint as it is.
    rows = [(1, "some words in a row"), (2, "some words  in a row"), (2, "nothing like the others"), (3, "came with two spaces"), (3, "came with  two spaces")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id for r in left) == [1, 2, 3] and rows[2] in map(tuple, left)
