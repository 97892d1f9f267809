"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns, regardless of
name. Null text is treated as empty, null and duplicate ids are allowed, and empty input produces
empty output. See the operators in :mod:`tallygrid.llm` for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallygrid.llm.decontamination import drop_contaminated
from tallygrid.llm.packing import pack_documents
from tallygrid.llm.quality_rules import learn_decision_list
from tallygrid.llm.queries import default_tokenizer, read_corpus_table
from tallygrid.llm.simhash import drop_near_duplicates
from tallygrid.llm.spans import remove_spans
from tallygrid.llm.staging import stored_step
from tallygrid.llm.suffix_dedup import repeated_byte_spans


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is short, null, repetitive or rejected by the learned rules.

    The rules are trained on the stored ``documents`` table, since the labels refer to that table.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return learn_decision_list(read_corpus_table(spark, sf_dir), labels).keep(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated 256-byte substrings and drop documents that become empty.

    Fifty words of prose are about 300 bytes, so passages of that length are well above the minimum.
    """
    return remove_spans(docs, repeated_byte_spans(docs, min_bytes=256))


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return chunks with token ids and checksums."""
    chunks = pack_documents(docs, default_tokenizer(), end_id=0, capacity=2048)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir)
    run_stage = stored_step(lambda df, stage: stage(spark, df, sf_dir))
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
