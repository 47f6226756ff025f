"""The corpus pipeline over the odd and the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark):
    for tables in ("odd", "sf0.001"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
        docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
        counts = [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, folder).cache()
            assert out.dtypes == docs.dtypes, name
            counts.append(out.count())
            docs = out
        assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
        packed = corpus_pipeline.run(spark, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
