"""Store a corpus as binary files of token ids, with random access to individual tokens.

The token ids of all documents form one sequence, in ascending ``doc_id`` order. Each ``.dac`` file
stores a contiguous range of it as pages of whole documents. The page layout is (little-endian):

====================  =========================================================
``DAC1``              magic number (4 bytes)
documents             document count (32 bits)
document table        per document: id (64 bits), token count (32 bits),
                      and null-id flag (8 bits)
tokens                token ids encoded with :mod:`tallygrid.llm.direct_codes`
====================  =========================================================

The folder's manifest records each page's file, byte offset and starting token position.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    sequence,
    shiftright,
    xxhash64,
)

from tallygrid.filesystem import HadoopPath
from tallygrid.llm.arrays import to_binary_array, lengths_to_offsets, text_blocks
from tallygrid.llm.corpus import document_id, text_bytes
from tallygrid.llm.direct_codes import DirectCode, encode
from tallygrid.llm.settings import BLOCK_BYTES, TOKEN_FILE_BYTES
from tallygrid.llm.staging import limit_arrow_batch_bytes, stored
from tallygrid.llm.task_files import (
    create_file,
    has_manifest,
    open_file,
    read_manifest,
    write_manifest,
)
from tallygrid.llm.tokenizing import Encoder, broadcast_tokenizer, tokenizer_tasks
from tallygrid.parameters import check_count
from tallygrid.plans.joins import Lookup
from tallygrid.plans.ordering import running_total
from tallygrid.plans.scratch import scratch_scope
from tallygrid.settings import shuffle_partitions

_MAGIC = b"DAC1"
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_unnamed", "?")])

# The range join between positions and candidate pages uses bins of 2**_STRETCH_BITS tokens.
_STRETCH_BITS = 20


def _encode_page(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    doc_table = np.rec.fromarrays(
        [doc_ids.fill_null(0), lengths, doc_ids.is_null()], _DOCUMENT
    )
    return (
        _MAGIC
        + len(doc_table).to_bytes(4, "little")
        + doc_table.tobytes()
        + encode(ids)
    )


class _Page:
    """Reader for a single page of an open token file."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        header = file.read_at(8, offset)
        if header[:4] != _MAGIC:
            raise ValueError(f"no page of token ids starts at byte {offset}")
        self._file = file
        self._table = offset + len(header)
        self._table_bytes = int.from_bytes(header[4:], "little") * _DOCUMENT.itemsize
        self.code = DirectCode(file.read_at, self._table + self._table_bytes)

    def documents(self, page_start: int) -> pa.RecordBatch:
        doc_table = np.frombuffer(
            self._file.read_at(self._table_bytes, self._table), _DOCUMENT
        )
        lengths = doc_table["n_tokens"].astype(np.int64)
        return pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_table["doc_id"].copy(), mask=doc_table["is_unnamed"].copy()
                ),
                "start": page_start + lengths_to_offsets(lengths)[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(
                    self.code.values(0, int(lengths.sum())), lengths
                ),
            }
        )


class TokenStore:
    """Reader and writer for token files in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, folder).qualified()

    def write(self, docs: DataFrame, tokenizer_file: str, end_id: int) -> None:
        """Tokenize and write every document, followed by ``end_id``. The store is write-once.

        Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` sort last, ties
        are broken by a hash of the text, and duplicate rows are preserved.
        """
        check_count("end_id", end_id, minimum=0)
        if has_manifest(self._spark, self._folder):
            raise FileExistsError(f"{self._folder} already holds token files")
        folder = self._folder
        block_bytes = BLOCK_BYTES.get(self._spark)
        vocabulary = broadcast_tokenizer(self._spark, tokenizer_file)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(vocabulary.value, end_id)
            pages = []
            offset = 0
            with ExitStack() as stack:
                for block in text_blocks(batches, block_bytes):
                    if not pages:
                        file_name, file = create_file(folder, ".dac")
                        stack.enter_context(file)
                    ids, lengths = encoder.encode(block["text"])
                    pages.append(
                        {"file_name": file_name, "offset": offset, "n_tokens": len(ids)}
                    )
                    offset += file.write(_encode_page(block["doc_id"], ids, lengths))
            if pages:
                yield pa.RecordBatch.from_pylist(pages)

        sort_cols = [col("doc_id").asc_nulls_last(), col("text_hash")]
        with scratch_scope(self._spark), limit_arrow_batch_bytes(
            self._spark, block_bytes
        ):
            pages = stored(
                docs.select(document_id(), text_bytes().alias("text"))
                .withColumn("text_hash", xxhash64("text"))
                .repartitionByRange(tokenizer_tasks(docs, TOKEN_FILE_BYTES), *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .mapInArrow(
                    write_partition, "file_name string, offset long, n_tokens long"
                )
                .withColumn("page", monotonically_increasing_id())
            )
            page_ranges = running_total(pages, "page", col("n_tokens"), "end")
            start = (col("end") - col("n_tokens")).alias("start")
            write_manifest(
                page_ranges.select("file_name", "offset", start, "n_tokens"), folder
            )

    def documents(self) -> DataFrame:
        """Return each stored document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``.

        ``ids`` holds the token ids, including the end id, as little-endian unsigned 32-bit integers.
        """

        def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page in batch.to_pylist():
                    with open_file(page["path"]) as file:
                        yield _Page(file, page["offset"]).documents(page["start"])

        pages = read_manifest(self._spark, self._folder)
        return pages.repartition(shuffle_partitions(self._spark)).mapInArrow(
            read_pages, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, omitting those out of range."""

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = []
                by_page = groupby(
                    batch.to_pylist(), lambda row: (row["path"], row["offset"])
                )
                for (path, offset), rows in by_page:
                    with open_file(path) as file:
                        decoder = _Page(file, offset).code
                        indices = (row["position"] - row["start"] for row in rows)
                        ids += [
                            int(decoder.values(index, index + 1)[0])
                            for index in indices
                        ]
                yield pa.record_batch({"position": batch["position"], "token_id": ids})

        position = col("position")
        start = col("start")
        last = start + col("n_tokens") - 1
        bins = sequence(*(shiftright(bound, _STRETCH_BITS) for bound in (start, last)))
        pages = read_manifest(self._spark, self._folder).withColumn(
            "stretch", explode(bins)
        )
        distinct_positions = positions.select(position.cast("long")).distinct()
        return (
            Lookup(pages, ["stretch"])
            .join(
                distinct_positions.withColumn(
                    "stretch", shiftright(position, _STRETCH_BITS)
                )
            )
            .filter(position.between(start, last))
            .sortWithinPartitions("position")
            .mapInArrow(read_tokens, "position long, token_id long")
        )
