"""Tests for WARC I/O and corruption recovery. Pages are synthetic and deliberately corrupted."""

import gzip
import io
import random
import tracemalloc
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.warc import read_archives, write_archives
from tallygrid.llm.warc_format import Gap, Record, format_record, recover_records
from tests.comparison import frame, rows

PAYLOADS = [
    b"first",
    b"",
    b"looks like a start: \x1f\x8b\x08\r\n\r\nWARC/1.0\r\nWARC-Type: x\r\n\r\n",
    random.Random(0).randbytes(20_000),
    b"last" * 30_000,
]
RECORDS = [
    format_record({"WARC-Type": "resource", "WARC-Record-ID": record_id}, payload)
    for record_id, payload in enumerate(PAYLOADS)
]
MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]

parametrize_compression = pytest.mark.parametrize(
    "units", [RECORDS, MEMBERS], ids=["plain", "gzip"]
)


def recover_payloads_and_gaps(*parts: bytes) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(io.BytesIO(b"".join(parts))))
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize(
    "units", [RECORDS, MEMBERS, [gzip.compress(b"".join(RECORDS))]]
)
def test_intact_archive_has_no_gaps(units):
    assert recover_payloads_and_gaps(*units) == (PAYLOADS, [])


@parametrize_compression
@settings(deadline=None)
@given(data=st.data())
def test_truncated_record_does_not_affect_other_records(units, data):
    index = data.draw(st.integers(0, len(units) - 1))
    truncated = units[index][: data.draw(st.integers(1, len(units[index]) - 10))]
    payloads, (gap,) = recover_payloads_and_gaps(
        *units[:index], truncated, *units[index + 1 :]
    )
    assert payloads == PAYLOADS[:index] + PAYLOADS[index + 1 :]
    assert (gap.offset, gap.length) == (sum(map(len, units[:index])), len(truncated))


@parametrize_compression
def test_garbage_bytes_and_bit_flip_are_reported_as_exact_gaps(units):
    flipped = bytearray(units[3])
    flipped[10_000] ^= 1
    parts = [b"\0" * 8_190, *units[:3], bytes(flipped), units[4], b"\x1f\x8b"]
    offsets = list(accumulate(map(len, parts), initial=0))
    payloads, gaps = recover_payloads_and_gaps(*parts)
    assert payloads == [*PAYLOADS[:3], PAYLOADS[4]]
    assert gaps == [
        Gap(0, 8_190, "no version line"),
        Gap(
            offsets[4],
            len(flipped),
            "wrong digest" if units is RECORDS else "corrupt gzip member",
        ),
        Gap(offsets[6], 2, "no version line"),
    ]


@pytest.mark.parametrize("length", [b"4", b"999999999999", b"-5", b"five"])
@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_invalid_content_length_is_reported_as_gap(length, wrap):
    malformed = wrap(
        RECORDS[0].replace(b"Content-Length: 5", b"Content-Length: " + length)
    )
    gap = Gap(0, len(malformed), "wrong content length")
    assert recover_payloads_and_gaps(malformed, RECORDS[4]) == ([PAYLOADS[4]], [gap])


@settings(deadline=None)
@given(data=st.data())
def test_truncated_record_in_gzip_member_does_not_affect_other_records(data):
    index = data.draw(st.integers(0, len(RECORDS) - 1))
    truncated = RECORDS[index][: data.draw(st.integers(1, len(RECORDS[index]) - 10))]
    member = gzip.compress(
        b"".join([*RECORDS[:index], truncated, *RECORDS[index + 1 :]])
    )
    payloads, (gap,) = recover_payloads_and_gaps(MEMBERS[0], member, MEMBERS[1])
    assert payloads == [
        PAYLOADS[0],
        *PAYLOADS[:index],
        *PAYLOADS[index + 1 :],
        PAYLOADS[1],
    ]
    assert gap == Gap(
        len(MEMBERS[0]), len(truncated), gap.damage, sum(map(len, RECORDS[:index]))
    )


def test_invalid_content_length_in_large_gzip_member_uses_bounded_memory():
    malformed = RECORDS[0].replace(b"Content-Length: 5", b"Content-Length: 999999999")
    archive = io.BytesIO(
        gzip.compress(RECORDS[4] * 30 + malformed + RECORDS[4] * 400, 1)
    )
    tracemalloc.start()
    gaps = [
        entry if isinstance(entry, Gap) else None for entry in recover_records(archive)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    gap = Gap(0, len(malformed), "wrong content length", 30 * len(RECORDS[4]))
    assert gaps == [*[None] * 30, gap, *[None] * 400]
    assert peak_bytes < 400 * len(RECORDS[4]) / 8


def test_truncated_gzip_member_yields_records_before_truncation():
    malformed = RECORDS[0].replace(b"Content-Length: 5", b"Content-Length: 15000")
    truncated = gzip.compress(b"".join([malformed, *RECORDS]))[:10_000]
    payloads, gaps = recover_payloads_and_gaps(truncated)
    assert payloads == PAYLOADS[:3]
    assert [(gap.length, gap.inflated_offset) for gap in gaps] == [
        (len(malformed), 0),
        (10_000, None),
    ]


def test_archives_round_trip_and_tolerate_corruption(roomy, folder):
    pages = [(n, f"https://example.org/{n} x", f"<p>{n % 3}ü</p>") for n in range(5)]
    pages_df = frame(roomy, "page_id long, url string, html string", pages).repartition(
        1
    )
    captured_at = datetime(2020, 1, 2, tzinfo=timezone.utc)
    write_archives(pages_df, folder, file_bytes=900, captured_at=captured_at)
    first, *others = sorted(Path(folder).glob("*.warc.gz"))
    assert others and b"WARC-Date: 2020-01-02T00:00:00Z\r\n" in gzip.decompress(
        first.read_bytes()
    )
    first.with_name("left-by-a-failed-task.warc.gz").write_bytes(first.read_bytes())
    records = read_archives(roomy, folder)
    assert rows(records.select("page_id", "url", "record_type", "payload")) == [
        (
            n,
            url.replace(" ", "%20"),
            *(("response", html.encode()) if n > 1 else ("revisit", b"")),
        )
        for n, url, html in pages
    ]

    first.write_bytes(first.read_bytes()[20:])
    records = read_archives(roomy, folder)
    assert records.filter("damage IS NULL").count() == 4
    gaps = records.filter("gap_bytes > 0")
    assert rows(gaps.select("offset", "damage")) == [(0, "no version line")]


def test_payloads_below_size_threshold_are_not_deduplicated(roomy, folder):
    pages = [(n, None, html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]
    write_archives(
        frame(roomy, "page_id long, url string, html string", pages), folder, 4
    )
    revisits = read_archives(roomy, folder).filter("record_type = 'revisit'")
    assert rows(revisits.select("page_id", "url")) == [(2, "about:blank")]


def test_external_archives_are_discovered_by_file_extension(roomy, tmp_path):
    (tmp_path / "more crawls").mkdir()
    (tmp_path / "more crawls" / "a.warc").write_bytes(RECORDS[0])
    (tmp_path / "b.warc.gz").write_bytes(MEMBERS[1])
    (tmp_path / "notes.txt").write_text("no archive")
    assert rows(read_archives(roomy, str(tmp_path)).select("record_id")) == [
        ("0",),
        ("1",),
    ]
