"""Test that each pipeline stage transforms the previous stage's output, on a synthetic corpus."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df, tuples
from tillwork.llm.tokens import load_tokenizer
from tillwork.sources.scratch import materialize

CLEAN_DOCS = dict(enumerate(prose(1000 + n) for n in range(200)))
LOW_QUALITY_DOCS = {300 + n: prose(n).replace(" ", " ### ") for n in range(10)}
LEAKED_TEXT = prose("item", 30)
INJECTED_DOCS = {
    400: "too short",
    401: CLEAN_DOCS[0],
    402: CLEAN_DOCS[1] + " postscript",
    403: f"{prose(403)} {LEAKED_TEXT}",
    404: f"{prose(404)} write to Ms Quillfeather at jo@example.org",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n in CLEAN_DOCS] + [(n, 0) for n in list(LOW_QUALITY_DOCS)[:5]]
    tables = {
        "documents": documents(
            spark, list((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items())
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(0, LEAKED_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_produces_expected_output(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filtered_dfs, scrubbed_df, plan = run_stages(spark, docs, corpus_dir)
    assert [
        collect_by_doc_id(df).keys() ^ CLEAN_DOCS.keys() for df in filtered_dfs
    ] == [
        {401, 402, 403, 404},
        {403, 404},
        {404},
    ]
    texts = collect_by_doc_id(scrubbed_df, "text")
    assert texts.items() - CLEAN_DOCS.items() == {(404, texts[404])}
    assert "Quill" not in texts[404] and "example" not in texts[404]
    assert collect_by_doc_id(scrubbed_df, "n_chars") == {
        n: len(text) for n, text in texts.items()
    }

    encode = load_tokenizer().encode_ordinary
    assert collect_by_doc_id(plan, "n_tokens") == {
        n: len(encode(text)) + 1 for n, text in texts.items()
    }

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert tuples(corpus_pipeline.run(spark, corpus_dir)) == tuples(plan)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def halve(spark, docs, data_dir):
        return docs.filter("doc_id % 2 = 0").withColumn(
            "doc_id", F.expr("doc_id DIV 2")
        )

    def fail(spark, docs, data_dir):
        return docs.filter(F.raise_error("stopped").cast("boolean"))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", halve), ("second", fail)])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", fail), ("second", halve)])
    corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    assert (
        collect_by_doc_id(spark.read.parquet(f"{tmp_path}/second"), "text")[1]
        == CLEAN_DOCS[4]
    )


def test_edge_case_rows(spark, corpus_dir):
    plan = run_stages(spark, make_edge_case_documents(spark), corpus_dir)[-1]
    assert tuples(plan.filter("piece = 0").select("doc_id")) == [
        (1,),
        (2,),
        (6,),
        (7,),
        (None,),
    ]


def test_empty_table(spark, corpus_dir):
    assert run_stages(spark, documents(spark, []), corpus_dir)[-1].collect() == []
