"""Corpus preprocessing: language and quality filtering, near-deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous stage. The filters preserve the input columns, including extra
ones, and accept an empty DataFrame. Null and empty texts are dropped in the first stage; rows with a null ``doc_id``,
``lang`` or ``source`` are filtered on their text like any other row; deduplication keeps one copy of a duplicate row.
Texts are never truncated. A text whose top two languages tie is dropped, and each group of near duplicates keeps the
document with the lowest ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from subledger.llm.decontamination import drop_contaminated
from subledger.llm.language import fit_language_model, filter_by_language
from subledger.llm.near_duplicates import drop_near_duplicates
from subledger.llm.pieces import encode_pieces
from subledger.llm.quality import filter_by_quality, plan_cascade
from subledger.llm.queries import PIECE_MODEL, is_held_out
from subledger.llm.tables import read_table
from subledger.storage import files
from subledger.storage.scratch import new_run_folder, scratch_scope
from subledger.storage.snapshots import Snapshot, SnapshotWriter


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages."""
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return filter_by_quality(docs, plan_cascade(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near duplicates (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, ``n_tokens`` and a flag for lossless round-trip decoding."""
    return encode_pieces(docs, PIECE_MODEL).drop("text")


STAGES = [
    ("language", filter_language),
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, publishing each result as Parquet in ``<output_dir>/<stage>``.

    To resume after a failure, rerun with the same ``output_dir``: stages that are already published are skipped.
    """
    run_dir = output_dir or new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    input_snapshot = Snapshot(files.qualify_path(spark, sf_dir), {})
    for name, stage in STAGES:
        run_metadata = {"job": name, "input": input_snapshot.folder}
        output_snapshot = Snapshot.published_in(spark, f"{run_dir}/{name}")
        if output_snapshot is None:
            writer = SnapshotWriter(spark, input_snapshot, f"{run_dir}/{name}")
            with scratch_scope():
                writer.write(name, stage(spark, docs, sf_dir))
            output_snapshot = writer.publish(run_metadata)
        elif output_snapshot.run != run_metadata:
            raise FileExistsError(
                f"{run_dir} holds the output of another run: {output_snapshot.run}"
            )
        docs = output_snapshot.tables[name].read(spark)
        input_snapshot = output_snapshot
    return docs
