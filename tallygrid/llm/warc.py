"""Write web pages to WARC archives and read them back, tolerating corrupt records."""

import gzip
import io
import logging
import math
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrid.filesystem import HadoopPath
from tallygrid.llm.corpus import text_bytes
from tallygrid.llm.settings import BLOCK_BYTES
from tallygrid.llm.task_files import (
    create_file,
    has_manifest,
    open_file,
    read_manifest,
    write_manifest,
)
from tallygrid.llm.warc_format import (
    Gap,
    Record,
    format_record,
    recover_records,
    sha1_label,
)
from tallygrid.parameters import check_count
from tallygrid.plans.joins import Lookup
from tallygrid.plans.scratch import scratch_scope

# Standard WARC profile for a revisit record whose payload matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 4

_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "length": pa.int64(),
        "damage": pa.string(),
        "inflated_offset": pa.int64(),
    }
)
_HEADER_BYTES = 1024
_TASK_BYTES = 64 * 2**20


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id} {digest}')}>"


def _format_page_record(page: dict, date: str) -> bytes:
    digest = sha1_label(page["payload"])
    original_id = page["refers_to"]
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: f"%{ord(match[0]):02X}",
        page["url"] or _PLACEHOLDER_URL,
    )
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    if original_id is None:
        return format_record(headers, http_head + page["payload"])
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
    }
    return format_record(headers | revisit_headers, http_head)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and ``refers_to``, a revisit's original page id."""
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    refers_to = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    return (
        Lookup(originals.drop("n_pages"), ["content"])
        .join(pages, "left")
        .select("page_id", "url", "payload", refers_to.alias("refers_to"))
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records. Null ids sort lowest, and rows tied for the largest id
    are all written as responses with the same record id.

    A null or empty URL is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored. Empty input produces a directory with no archives.

    Each record is a separate gzip member, and files roll over once they reach ``file_bytes``. All
    records are timestamped with ``captured_at``, which defaults to the current time.
    """
    check_count("min_revisit_bytes", min_revisit_bytes, minimum=0)
    check_count("file_bytes", file_bytes)
    output_dir = HadoopPath(pages.sparkSession, output_dir).qualified()
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (
            gzip.compress(_format_page_record(row, date), _GZIP_LEVEL, mtime=0)
            for row in rows
        )
        for first_member in members:
            file_name, file = create_file(output_dir, ".warc.gz")
            bytes_written = 0
            with file:
                for member in chain([first_member], members):
                    bytes_written += file.write(member)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"file_name": [file_name], "length": [bytes_written]})

    with scratch_scope(pages.sparkSession):
        records = _with_revisit_references(pages, min_revisit_bytes)
        write_manifest(
            records.mapInArrow(write_partition, "file_name string, length long"),
            output_dir,
        )


def _list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    if has_manifest(spark, input_dir):
        return read_manifest(spark, input_dir)
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path", "length")


def _scan_file(path: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    with io.BufferedReader(open_file(path), 2**20) as file:
        for entry in recover_records(file):
            if isinstance(entry, Gap):
                logging.getLogger(__name__).warning(
                    "Quarantined in %s: %s", path, entry
                )
            rows.append({"path": path, **vars(entry)})
            n_bytes += _HEADER_BYTES + (
                len(entry.payload) if isinstance(entry, Record) else 0
            )
            if n_bytes >= block_bytes:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives under a directory, returning one row per valid record or quarantined gap.

    Reads the files committed by :func:`write_archives`, or all ``.warc`` and ``.warc.gz`` files if
    there is no manifest. Every row has a ``path`` and an ``offset``.

    - Record rows have ``record_type``, ``record_id``, ``url``, ``payload`` and all ``headers``,
      plus ``page_id``, ``payload_digest`` (no algorithm prefix) and ``refers_to_id`` if present.
    - Gap rows instead have ``gap_bytes`` and the validation error in ``damage``. For a gap within
      a multi-record gzip member, ``inflated_offset`` is its start in the decompressed content.
    """
    files = _list_archives(spark, input_dir)
    n_files, n_bytes = files.agg(count("*"), F.sum("length")).first()
    n_tasks = max(
        math.ceil((n_bytes or 0) / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    block_bytes = BLOCK_BYTES.get(spark)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _scan_file(path, block_bytes)

    headers = col("headers")
    return (
        files.repartitionByRange(max(1, min(n_tasks, n_files)), "path")
        .mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
        .select(
            "path",
            "offset",
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-target-uri"].alias("url"),
            headers["page-id"].try_cast("long").alias("page_id"),
            substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            headers["warc-refers-to"].alias("refers_to_id"),
            "payload",
            "headers",
            col("length").alias("gap_bytes"),
            "damage",
            "inflated_offset",
        )
    )
