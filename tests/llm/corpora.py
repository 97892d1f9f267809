"""Small test corpora covering edge cases. All texts, labels and URLs are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ko mi zu ren tal ö ñe vis qua lo de 語".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_id text_hash counts spans cut fingerprint words payload content draw".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).rstrip()


def shouted(seed: int) -> str:
    return generate_text(seed, 80).upper()


def with_symbols(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "## ")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with ``doc_id`` numbered from 0 in input order."""
    texts = pa.array(list(texts), pa.string())
    doc_ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts}))


ITEMS = [
    generate_text(900, 40),
    generate_text(901, 14),
    generate_text(902, 300),
    "Xylo phone!",
    "",
    None,
    generate_text(900, 40),
]
PASSAGE = generate_text(910, 90)


def _labeled_texts() -> list[tuple[str | None, int | None]]:
    high_quality = [generate_text(seed, 60 + 9 * seed) for seed in range(30)]
    edge_cases = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        "no\u00a0break\u2003wide \x1cseparator\x85 \x00 \x01 a\x01 e\u0301 \u0301e İΣ ΑΣ 🙂🙂",
        "it's 'll 1234 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
        "same line\nsame line\r\n \n \nsame line",
        "a" * 399,
        "b" * 400,
        "c" * 401,
        "é" * 3_000,
        "tick tock " * 400,
        generate_text(50, 30_000) + " " + ITEMS[1],
        f"{generate_text(51, 70)} {generate_text(52, 70)} {generate_text(51, 70)}",
        generate_text(53, 35) + " left",
        generate_text(53, 35).replace(" ", " \t ") + " right",
        generate_text(54, 34) + " left",
        generate_text(54, 34) + " right",
        f"{generate_text(55, 60)} {ITEMS[0].replace(',', '')} {generate_text(56, 60)} xylo, PHONE",
        f"{generate_text(57, 60)} {generate_text(900, 33)}",
        f"{generate_text(58, 60)} {generate_text(900, 32)}",
        f"{generate_text(59, 60)} ä{PASSAGE}ä",
        f"{generate_text(60, 60)} Ĥ{PASSAGE}ö",
    ]
    duplicates = [generate_text(70, 120)] * 25 + [
        f"{generate_text(71, 1_500)} {suffix}" for suffix in "abc"
    ]
    overlapping = [
        f"{generate_text(seed, 40)} {PASSAGE} {generate_text(seed + 50, 40)}"
        for seed in range(100, 115)
    ]
    low_quality = [
        make(seed) for seed in range(200, 210) for make in (shouted, with_symbols)
    ]
    groups = (
        (high_quality, 1),
        (edge_cases + duplicates + overlapping, None),
        (low_quality, 0),
    )
    return [(text, label) for texts, label in groups for text in texts]


def _tables() -> dict[str, pa.Table]:
    texts, qualities = map(list, zip(*_labeled_texts()))
    doc_ids = [(index * 37) % 211 - 20 for index in range(len(texts))]
    labels = {
        "doc_id": [*doc_ids, None, 999, doc_ids[0]],
        "quality": [*qualities, 1, 0, 1],
    }
    # Add null IDs, an ID with two different texts, an exact duplicate row and the maximum int64 ID.
    doc_ids += [None, None, None, 500, 500, 501, 501, 2**63 - 1]
    texts += [generate_text(300, 70), generate_text(70, 120), None]
    texts += [generate_text(seed, 70) for seed in (301, 302, 303, 303, 304)]
    pages = [f"<p>{generate_text(seed % 7, 50)}</p>" for seed in range(12)] + [
        "<b>hot</b>"
    ] * 30
    pages += [
        None,
        "",
        "WARC/1.1\r\n\r\n\r\n",
        "é" * 200_000,
        "twice",
        "twice",
        "",
        "alone",
    ]
    urls = [
        "https://example.org/a b\r\nWARC-Type: x",
        None,
        "",
        "https://example.org/ü",
    ]
    return {
        "documents": pa.table(
            {
                "doc_id": doc_ids,
                "text": texts,
                "lang": pa.nulls(len(texts), pa.string()),
                "source": ["hot"] * len(texts),
                "n_chars": [None if text is None else len(text) for text in texts],
            }
        ),
        "labels": pa.table(labels),
        "benchmark": pa.table({"item_id": [7, 1, 2, None, 4, 5, 6], "text": ITEMS}),
        "pages": pa.table(
            {
                "page_id": [*range(len(pages) - 4), 90, 90, None, None],
                "url": (urls * len(pages))[: len(pages)],
                "html": pages,
            }
        ),
    }


def write_tables(folder: Path, empty: bool = False) -> str:
    """Write each table as two Parquet files, adding columns that collide with internal names."""
    for name, table in _tables().items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat(column, len(table)))
        table = table[: 0 if empty else None]
        (folder / f"{name}.parquet").mkdir()
        for index, part in enumerate(
            [table[: len(table) // 2], table[len(table) // 2 :]]
        ):
            pq.write_table(part, folder / f"{name}.parquet" / f"{index}.parquet")
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
