from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import concat, desc, length, lit, unhex

import corpus_pipeline
from pitlens.llm.cli import main
from pitlens.llm.tokenization import decode, load_vocabulary
from pitlens.storage import materialize, get_checkpoint_root
from tests.llm.texts import EDGE_CASE_TEXTS, replace_words, generate_text
from tests.support.compare import values

ITEM = generate_text(20, "item")
PASSAGE = generate_text(90, "passage")
ARTICLE = generate_text(300, "article")
TEXTS = [
    ARTICLE,
    ARTICLE,
    replace_words(ARTICLE, [50, 150], 0),
    f"{generate_text(100, 3)} {PASSAGE}",
    f"{generate_text(100, 4)} {PASSAGE}",
    f"{generate_text(100, 5)} {ITEM}",
    "buy now " * 50,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(docs) -> str:
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        docs.selectExpr("doc_id", "1 AS quality").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        benchmark_df = spark.createDataFrame(
            [(0, ITEM), (1, None)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_keeps_expected_rows_and_preserves_schema(spark, docs_of, corpus_of):
    conflicting_columns = dict.fromkeys(
        ["kept", "leaks", "n_chunks", "a.b"], [None] * len(TEXTS)
    )
    docs = docs_of(TEXTS, **conflicting_columns).withColumn(
        "n_chars", length("text").cast("long")
    )
    corpus_dir = corpus_of(docs)
    input_dtypes = docs.dtypes
    ids_per_stage = []
    docs = docs.union(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(values(docs, "doc_id"))
    assert ids_per_stage == [
        sorted([0, 1, 2, 3, 4, 5] * 2),
        [0, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 3, 4],
    ]
    assert docs.where("n_chars != length(text)").isEmpty()


def test_run_tokenizes_cleaned_texts_and_retains_one_checkpoint(
    spark, docs_of, corpus_of
):
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_root.glob("pitlens/*"))
    encoded_df = corpus_pipeline.run(spark, corpus_of(docs_of(TEXTS)))
    assert len(set(checkpoint_root.glob("pitlens/*")) - existing_checkpoints) == 1
    texts = dict(values(decode(encoded_df, load_vocabulary()), "doc_id", "text"))
    truncated_text = texts.pop(4)
    assert texts == {0: TEXTS[0], 3: TEXTS[3]}
    assert (
        TEXTS[4].startswith(truncated_text) and 100 <= len(truncated_text.split()) < 120
    )


def test_empty_input_returns_no_rows(spark, docs_of, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of(docs_of([]))).isEmpty()


def test_all_stages_tolerate_invalid_utf8(spark, docs_of, corpus_of):
    # Deliberately append an invalid UTF-8 byte.
    invalid_text = concat("text", unhex(lit("FF")).cast("string"))
    encoded_df = corpus_pipeline.run(
        spark, corpus_of(docs_of(TEXTS[:3]).withColumn("text", invalid_text))
    )
    assert values(decode(encoded_df, load_vocabulary()), "text") == [f"{ARTICLE}�"]


def test_cli_saves_job_output(spark, docs_of, corpus_of, output):
    corpus_dir = corpus_of(docs_of(TEXTS))
    main(["document_shards", "--data", corpus_dir, "--save", output, "--shards", "2"])
    assert set(values(spark.read.parquet(output), "shard")) == {0, 1}


def test_stages_are_deterministic_under_task_retries_and_row_reordering(
    spark, docs_of, corpus_of
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("deliberate failure of a first attempt")

    docs = docs_of(TEXTS)
    corpus_dir = corpus_of(docs)
    for _, stage in corpus_pipeline.STAGES:
        reordered_df = materialize(
            docs.repartition(2).sortWithinPartitions(desc("doc_id"))
        )
        retried_df = stage(
            spark, reordered_df.mapInArrow(fail_once, reordered_df.schema), corpus_dir
        )
        docs = materialize(stage(spark, docs, corpus_dir))
        assert values(materialize(retried_df), "*") == values(docs, "*")
