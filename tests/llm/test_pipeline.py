"""The pipeline's stages, one after the other, over the small stored tables with odd rows."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_drop_what_they_should(spark, tmp_path):
    source = data_dir("odd")
    docs = first = spark.read.parquet(f"{source}/documents.parquet")
    counts = []
    for turn, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, source).write.parquet(str(tmp_path / str(turn)))
        docs = spark.read.parquet(str(tmp_path / str(turn)))
        counts.append(docs.count())
        if turn < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == first.columns
    assert first.where("text is not null").count() == counts[0] > counts[1] > counts[2] > 0
    assert counts[3] == counts[4] == corpus_pipeline.run(spark, source).count()


def test_null_and_repeated_ids_neither_vanish_nor_multiply(spark, tmp_path):
    text = lambda k: " ".join(f"w{k}x{n}" for n in range(40))
    rows = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(3)), (7, text(4)), (8, text(3)), (9, text(5))]
    made = spark.createDataFrame([(i, x, "en", "s") for i, x in rows], "doc_id long, text string, lang string, source string")
    made.repartition(3).write.parquet(str(tmp_path / "docs"))
    for docs in (made, spark.read.parquet(str(tmp_path / "docs"))):
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, x) for i, x in {*rows} - {(8, text(3))})
        stream = corpus_pipeline.order_for_training(spark, docs, "")
        assert sorted((r.doc_id or 0, r.text) for r in stream.collect()) == sorted((i or 0, x) for i, x in rows)


def test_extra_columns_may_have_any_name(spark, tmp_path):
    names = ["row_id", "row", "of", "position", "size", "file", "index", "target", "component_id"]
    text = lambda k: " ".join(f"w{k}x{n}" for n in range(40))
    made = spark.createDataFrame([(k, text(k), "en", "s") for k in range(5)], "doc_id long, text string, lang string, source string")
    made = made.select("*", *(F.lit(name).alias(name) for name in names))
    made.write.parquet(str(tmp_path / "docs"))
    for docs in (made, spark.read.parquet(str(tmp_path / "docs"))):
        for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.order_for_training):
            assert sorted(stage(spark, docs, "").collect()) == sorted(made.collect())


def test_tokens_follow_the_numbers_of_files(spark, tmp_path):
    folder, names = tmp_path / "docs", {1: "part-00002-x", 2: "part-99999-x", 3: "part-100000-x"}
    folder.mkdir()
    for k, name in names.items():
        pq.write_table(pa.table({"doc_id": pa.array([9 - k], pa.int64()), "text": [f"text {k}"]}), str(folder / f"{name}.parquet"))
    found = corpus_pipeline.write_token_ids(spark, spark.read.parquet(str(folder)), "").orderBy("start").collect()
    assert [r.doc_id for r in found] == [8, 7, 6]
