"""Predefined ``(spark, sf_dir)`` queries that run each text operator on its full input table.

``sf_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables. When
an operator returns text or token ids, the query reduces them to counts and digests.
The tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from tallygrid.llm.corpus import is_in_fold, extract_words
from tallygrid.llm.decontamination import contamination_report
from tallygrid.llm.language_model import score_documents
from tallygrid.llm.packing import pack_documents
from tallygrid.llm.quality_ranking import classify_quality
from tallygrid.llm.quality_rules import learn_decision_list
from tallygrid.llm.simhash import near_duplicate_groups
from tallygrid.llm.spans import span_removal_report
from tallygrid.llm.staging import stored
from tallygrid.llm.substring_dedup import repeated_word_spans
from tallygrid.llm.suffix_dedup import repeated_byte_spans
from tallygrid.llm.token_store import TokenStore
from tallygrid.llm.warc import read_archives, write_archives
from tallygrid.plans.joins import salted_join
from tallygrid.plans.scratch import scratch_folder
from tallygrid.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def default_tokenizer() -> str:
    """Return the URI of the word-level BPE vocabulary on the machine that submits the job."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], 'word_bpe_49k.json').resolve()}"


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the corpus."""
    return score_documents(read_corpus_table(spark, sf_dir), ~is_in_fold(1, n_folds=5))


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing repeated substrings of at least 400 bytes."""
    docs = read_corpus_table(spark, sf_dir).select("doc_id", "text")
    n_bytes = length("text").cast("long")
    return span_removal_report(docs, repeated_byte_spans(docs, min_bytes=400)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every document with a decision list trained on the quality labels."""
    docs = read_corpus_table(spark, sf_dir)
    classified = learn_decision_list(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).judge(docs)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by transitively linking SimHash fingerprints within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, sf_dir), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return contamination_report(read_corpus_table(spark, sf_dir), benchmark)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and checksum their token ids."""
    store = TokenStore(spark, scratch_folder(spark))
    store.write(read_corpus_table(spark, sf_dir), default_tokenizer(), end_id=1)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the placement of each chunk."""
    chunks = pack_documents(
        read_corpus_table(spark, sf_dir), default_tokenizer(), end_id=0
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and resolve each record to its payload."""
    folder = scratch_folder(spark)
    write_archives(
        read_corpus_table(spark, sf_dir, "pages"), folder, min_revisit_bytes=0
    )
    error_message = format_string("%s at byte %d of %s", "damage", "offset", "path")
    records = stored(
        read_archives(spark, folder)
        .filter(assert_true(col("damage").isNull(), error_message).isNull())
        .select(
            "page_id",
            "payload_digest",
            "record_type",
            length("payload").cast("long").alias("payload_bytes"),
            coalesce("refers_to_id", "record_id").alias("response_id"),
        )
    )
    responses = (
        records.filter("record_type = 'response'")
        .select("response_id", col("page_id").alias("original"), "payload_bytes")
        .distinct()
    )
    resolved = salted_join(
        records.drop("payload_bytes"), responses, ["response_id"], "left"
    )
    refers_to = when(col("record_type") == "revisit", col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def repeated_words_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing repeated sequences of at least 35 words."""
    docs = read_corpus_table(spark, sf_dir).select("doc_id", "text")
    report = span_removal_report(docs, repeated_word_spans(docs, min_words=35))
    n_kept = size("kept_words")
    n_words = when(size("removed") > 0, size(extract_words(col("text").cast("string"))))
    return (
        report.withColumn("kept_words", extract_words(col("kept").cast("string")))
        .withColumn("n_words", n_words.otherwise(n_kept).cast("long"))
        .select(
            "doc_id",
            "n_words",
            (col("n_words") - n_kept).alias("n_removed"),
            sha2(array_join("kept_words", " "), 256).alias("kept_sha256"),
        )
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a ranking model trained on 75% of the labels."""
    is_held_out = is_in_fold(2, n_folds=4)
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out)
    scores = classify_quality(
        read_corpus_table(spark, sf_dir), train_labels, passing_score=0.7
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
