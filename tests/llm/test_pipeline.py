"""The stages one after another, on stored and on odd tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stages_keep_columns_and_drop_only_what_they_should(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == first.columns, name
        docs = out.checkpoint() if spark.sparkContext.getCheckpointDir() else out.cache()
        sizes.append(docs.count())
    assert first.count() >= sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0.5 * first.count()


def test_empty_table_passes_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0


def test_run_returns_ids(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert rows and all(len(r.ids) == 4 * r.n_tokens > 0 and r.text for r in rows)


def test_no_task_encodes_and_decodes(spark, sf001):
    """Each would keep a Python worker with a vocabulary of its own in memory."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = corpus_pipeline.as_tokens(spark, docs, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
