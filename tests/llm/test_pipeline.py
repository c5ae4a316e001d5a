import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from subledger.llm.pieces import decode_pieces
from subledger.llm.queries import PIECE_MODEL
from subledger.llm.tables import read_table
from tests.llm.corpus import generate_text, write_corpus
from tests.tables import row_multiset, collect_by_key

CLEAN_DOCS = {
    n: generate_text(30_000 if n == 0 else 150, n, "fr" if n % 2 else "en")
    for n in range(12)
}
QUESTION = generate_text(30, 99)
# Synthetic documents with deliberate defects, keyed by the stage that should drop them.
REJECTED_DOCS_BY_STAGE = {
    "language": {20: None, 21: "", 22: "1 2 3 " * 30},
    "quality": {
        30: generate_text(10, 30),
        31: generate_text(100, 31).replace(" ", " | ", 20),
    },
    "near_duplicates": {40: CLEAN_DOCS[2], 41: f"{CLEAN_DOCS[3]} leau"},
    "decontamination": {50: f"{generate_text(100, 50)} {QUESTION}"},
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [
        (n, text, "fr" if n % 2 else "en", "web", len(text))
        for n, text in CLEAN_DOCS.items()
    ]
    rows += [rows[1], (None, generate_text(150, 60), None, None, None)]
    rows += [
        (n, text, None, None, None)
        for texts in REJECTED_DOCS_BY_STAGE.values()
        for n, text in texts.items()
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_drops_expected_rows_and_preserves_others(
    spark, corpus_dir, tmp_path
):
    extra_columns = {
        name: lit("extra")
        for name in ("score", "count", "rejected_by", "document", "row", "ids")
    }
    docs = read_table(spark, corpus_dir, "documents").withColumns(extra_columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows = row_multiset(docs)
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert set(row_multiset(docs)) == {
            row for row in input_rows if row[0] not in REJECTED_DOCS_BY_STAGE[name]
        }
    encoded_df = corpus_pipeline.tokenize(spark, docs, corpus_dir)
    assert collect_by_key(decode_pieces(encoded_df, PIECE_MODEL), "doc_id", "text") == {
        **CLEAN_DOCS,
        None: generate_text(150, 60),
    }


def test_run_writes_every_stage_for_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, documents=[], benchmark=[]),
        f"{tmp_path}/out",
    )
    assert result.isEmpty() and {"doc_id", "ids"} < set(result.columns)
    assert {folder.name for folder in (tmp_path / "out").iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()


def test_interrupted_run_resumes_after_last_published_stage(
    spark, corpus_dir, tmp_path, out, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter(raise_error("disk full").isNull())

    def passthrough_stage(spark, docs, sf_dir):
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", failing_stage)],
    )
    with pytest.raises(PySparkException, match="disk full"):
        corpus_pipeline.run(spark, corpus_dir, out)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", passthrough_stage)],
    )
    assert row_multiset(corpus_pipeline.run(spark, corpus_dir, out)) == row_multiset(
        read_table(spark, corpus_dir, "documents")
    )
    with pytest.raises(FileExistsError, match="another run"):
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, documents=[]), out)
