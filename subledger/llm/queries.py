"""Queries that run the operators with their production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
)

from subledger.functions.columns import is_true, alias_columns, or_else
from subledger.llm.alignment import align_tokenizers, score_links
from subledger.llm.chat import compute_chat_digests, format_chats
from subledger.llm.decontamination import find_contamination
from subledger.llm.html_text import extract_main_text
from subledger.llm.language import fit_language_model, identify_languages
from subledger.llm.minhash import MinHash
from subledger.llm.near_duplicates import find_near_duplicates
from subledger.llm.pieces import encode_pieces
from subledger.llm.quality import BASE_RULES, evaluate_quality, plan_cascade
from subledger.llm.repair import repair_conversations, build_repair_report
from subledger.llm.secret_scan import SECRET_PATTERNS, find_secrets
from subledger.llm.sharding import assign_shards, with_slots
from subledger.llm.tables import read_table
from subledger.llm.token_files import read_token_files, write_token_files
from subledger.llm.urls import ALLOW, BLOCK, classify_urls, mine_url_rules
from subledger.operators.joins import lookup
from subledger.storage.scratch import materialize, new_run_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2
# Explicit allow/block rules by host and path. These take precedence over the mined rules.
URL_LIST = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def chat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and compute counts and digests from the formatted output."""
    return compute_chat_digests(
        format_chats(read_table(spark, data_dir, "conversations"))
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, with shards partitioned by language and length and balanced by bytes."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), shards=shards)
    checksum = crc32(or_else("text", "").cast("binary"))
    assignments_df = materialize(
        sharded_df.select(
            "doc_id",
            "size",
            *alias_columns(text_crc32=checksum, law=lit("bytes")),
            "shard",
        )
    )
    return with_slots(assignments_df, ["doc_id", "text_crc32"]).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model_file
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it fails a base rule, and whether it passes all rules."""
    docs_df = read_table(spark, data_dir, "documents")
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = greatest(*(rule(col) for rule in BASE_RULES.values()))
    evaluated_df = evaluate_quality(docs_df, plan_cascade(docs_df), metrics)
    return evaluated_df.select(
        "doc_id",
        *metrics,
        *alias_columns(base_failed=base_failed, kept=col("rejected_by").isNull()),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    token_dir = output_dir or new_run_folder(spark, "token_files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        WORD_TOKENIZER,
        EOS_TOKEN_ID,
        by_word=True,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Flag the deterministic 25% holdout set that is excluded from training. A null id is never held out."""
    return is_true(crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from the labelled pages.

    A page that matches the list is labelled bad if the list blocks it, so the mined rules generalize the list to
    unlisted pages. Any other page takes the labels of the document whose id is the last number in its path, and is bad
    if that document is low quality or toxic.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels_df = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(expr("any(greatest(quality = 0, toxic = 1))").alias("is_bad"))
    )
    explicit_rules_df = spark.createDataFrame(
        URL_LIST, "host string, path string, verdict string"
    ).coalesce(1)
    path_numbers = regexp_extract_all("path", lit(r"\d+"), 0)
    keyed_pages_df = classify_urls(pages_df, explicit_rules_df).withColumn(
        "doc_id", try_element_at(path_numbers, lit(-1)).try_cast("bigint")
    )
    labelled_df = lookup(keyed_pages_df, labels_df, "doc_id", spread="page_id")
    mined_rules_df = mine_url_rules(
        labelled_df.selectExpr(
            "url", "IF(rule IS NULL, is_bad, verdict = 'block') AS is_bad"
        )
    )
    classified_df = classify_urls(pages_df, explicit_rules_df, mined_rules_df)
    mined_rule = array_join("mined_rule", " ").alias("mined_rule")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    summary_columns = alias_columns(
        n_items=size("item_ids").cast("bigint"), items_sha256=sha2(item_ids_csv, 256)
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *summary_columns, "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )
    return groups_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults, the minimum-cost edits that repair it, and a digest of the result."""
    turns_df = read_table(spark, data_dir, "conversations")
    return build_repair_report(repair_conversations(turns_df), turns_df)


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    aligned_df = align_tokenizers(
        read_table(spark, data_dir, "documents"), BYTE_TOKENIZER, PIECE_MODEL
    )
    count_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_ends",
        "n_links": "link_pairs",
    }
    summary_df = aligned_df.withColumns(
        {
            **{
                name: size(column).cast("bigint")
                for name, column in count_columns.items()
            },
            "groups_sha256": expr("IF(groups = '', '', sha2(groups, 256))"),
        }
    )
    scored_df = score_links(summary_df, ["doc_id", *count_columns, "groups_sha256"])
    return scored_df.select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern matches, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents"), BYTE_RANKS).select(
        "doc_id",
        *alias_columns(
            **{
                f"n_{kind}": size(filter_by_kind(kind)).cast("bigint")
                for kind in SECRET_PATTERNS
            },
            base_sha256=sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256),
            spans=format_spans(col("secrets")),
        ),
    )
