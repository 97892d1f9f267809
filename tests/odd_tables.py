"""Small synthetic versions of the standard tables, filled with edge cases for the tests."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallygrid.sources.tables import SCHEMAS, table_path

START = datetime(2025, 3, 10, 21, 30, tzinfo=timezone.utc)

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

_INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (0.0, -math.inf),
    (1e7 + 1e-8, 0.0),
]

_EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t\r",
        "x,y",
        "8",
        "1;2",
        ",",
        "1,",
        "nan,inf",
        "0x1p3,1",
        "1d,2f",
        '"1","2"',
    ),
    *("1e400,0", "0,-10000000.1", "1e,2", ".,1", "1 2,3", "−1,2", "١,2", "\xa01,2"),
    *(
        " +.5 ,\t05. \r",
        "2E3,-0.0,extra",
        "1e-400,1e7",
        "\x0b3,\x0c4",
        "1,2," + "9" * 20_000,
    ),
]

_EDGE_CASE_ITEMS = [
    *(None, "", " ", "n/a", "N/A", "7.0", "7e0", "−7", "٧", "7\x00", "\U0001f600", "￮"),
    *("07", "+7", " 7\t", "7\n", "-0", "0" * 3000 + "7", "9" * 3000),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1)),
]


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """A table from tuples and a flat schema such as ``"seq long, item string"``."""
    fields = [
        (name, _TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.table(
        {n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(fields)}
    )


def _generate_positions(rng: random.Random) -> list[tuple]:
    cell_side = 1 / (2 * math.sqrt(2))
    positions = [
        *(
            (rng.gauss(x, 1.5), rng.gauss(-x, 1.5))
            for x in (-9, 3, 90)
            for _ in range(70)
        ),
        *(
            (20 + rng.randrange(12) / 10, 20 + rng.randrange(12) / 10)
            for _ in range(150)
        ),
        *((rng.uniform(-300, 300), rng.uniform(-300, 300)) for _ in range(50)),
        *((n * cell_side, -40 * cell_side) for n in range(-12, 12)),
        *((40 + n * 0.33, 7.0) for n in range(20)),
        *((float(n), 30.0) for n in range(6)),
        *[(50.0, 50.0)] * 5,
        *[(60.0, 50.0)] * 6,
        *[(0.0, 0.0), (-0.0, 0.0), (0.0, -0.0)] * 85,
        *[
            (61.0, 50.0),
            (-5e-324, 1.0),
            (1e7, -1e7),
            (1e7 - 1, -1e7),
            *_INVALID_COORDINATES,
        ],
    ]
    rng.shuffle(positions)
    return positions


def _ids(rng: random.Random, n: int) -> list[int]:
    return rng.sample(range(-n, 2 * n), n - 2) + [2**62, -(2**62)]


def _generate_timestamps(rng: random.Random, n: int) -> list[tuple]:
    """Generate (event time, batch time) pairs sorted by batch time.

    About a third share one batch time. Event times may be null, late or in the future.
    """
    minutes = [
        0,
        30,
        31,
        90,
        149,
        150,
        151,
        210,
        215,
        600,
        1589,
        1590,
        1650,
        1651,
        3000,
    ]
    delays = [
        timedelta(seconds=s) for s in (0, 1, 5, 60, 600, 600.000001, 90_000, -7200)
    ]
    batch_times = sorted(
        (
            START
            + timedelta(minutes=rng.choice(minutes), milliseconds=10 * rng.randrange(3))
            if rng.random() < 2 / 3
            else START + timedelta(minutes=200)
        )
        for _ in range(n)
    )
    return [
        (None if rng.random() < 0.03 else t - rng.choice(delays), t)
        for t in batch_times
    ]


def _add_redeliveries(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[7]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_item(rng: random.Random, position: int) -> str | None:
    burst_item = str(100 + position // 150)
    candidates = [
        rng.choice(_EDGE_CASE_ITEMS),
        burst_item,
        str(rng.randrange(12)),
        str(rng.randrange(-500, 500)),
    ]
    return rng.choice(["7", "7", *candidates])


def _generate_data_rows() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    set_ids = [1, 1, 1, 2, -3, None]
    point_coords, arrival_coords, line_coords = (
        _generate_positions(rng) for _ in range(3)
    )
    point_ids = _ids(rng, len(point_coords))
    known_ids = point_ids + list(range(10_000, 10_100))
    lines = [f"{x},{y}" for x, y in line_coords] + _EDGE_CASE_LINES
    edit_types = ["put"] * 5 + ["delete"] * 3 + ["PUT", "move", None]
    seqs = sorted(_ids(rng, 1500))
    return {
        "points": [
            (i, rng.choice(set_ids), *p) for i, p in zip(point_ids, point_coords)
        ]
        + [(9_999, 4, math.nan, None)],
        "point_lines": [
            (i, f"f{i % 3}", t) for i, t in zip(_ids(rng, len(lines)), lines)
        ],
        "point_arrivals": _add_redeliveries(
            rng,
            [
                (i, rng.choice(set_ids), *p, *t)
                for i, p, t in zip(
                    _ids(rng, len(arrival_coords)),
                    arrival_coords,
                    _generate_timestamps(rng, len(arrival_coords)),
                )
            ],
        ),
        "point_edits": _add_redeliveries(
            rng,
            [
                (
                    i,
                    rng.choice(known_ids[-260:]),
                    rng.choice(edit_types),
                    rng.choice(set_ids),
                )
                + (
                    *rng.choice(arrival_coords),
                    START + timedelta(days=rng.randrange(3)),
                )
                for i in range(300)
            ],
        ),
        "point_reviews": [
            (
                i,
                rng.choice(known_ids) if i % 3 else point_ids[0],
                rng.choice([True, False, None]),
            )
            for i in range(300)
        ],
        "known_centers": [
            (center_id, *position)
            for center_id, position in enumerate(
                [
                    (1.0, 0.0),
                    (-1.0, 0.0),
                    (20.0, 20.0),
                    (20.0, 20.0),
                    (90.0, -90.0),
                    (-9e6, 9e6),
                ]
                + _INVALID_COORDINATES,
                start=-2,
            )
        ],
        "embeddings": list(
            enumerate(
                [[rng.gauss(0, 0.05) for _ in range(3)] for _ in range(100)]
                + [
                    None,
                    [],
                    [0.1],
                    [None, 0.1],
                    [math.nan, 0.0],
                    [0.1, 0.1, None],
                    [2e7, 0.0],
                ]
            )
        ),
        "item_lines": _add_redeliveries(
            rng,
            [
                (
                    seq,
                    rng.choice([1, 1, 2, 3]),
                    _generate_item(rng, position),
                    *timestamps,
                )
                for position, (seq, timestamps) in enumerate(
                    zip(seqs, _generate_timestamps(rng, len(seqs)))
                )
            ]
            + [(5_000, 4, "123456", None, START), (5_001, 5, None, START, START)],
        ),
    }


_RUN_PARAMETERS = {
    "point_runs": [
        (1, 1, 1.0, 5, 4, 2),
        (2, 1, 1.0, 5, 4, 2),
        (3, 1, 1.0, 0, 1, 1),
        (4, 2, 0.01, 1, 500, 3),
        (5, -3, 1e7, 2000, 3, 1000),
        (6, 99, 1.0, 5, 3, 2),
        (7, None, 1.0, 5, 3, 2),
        (8, 1, math.nan, 5, 0, 2),
        (9, 1, 0.009, 5, 3, -1),
        (10, 1, 1.0, -1, None, 2),
        (11, 1, None, None, 3, None),
    ],
    "item_runs": [
        (1, 1, None, 0.05, 0.03, 0.5, None),
        (2, 1, None, 0.05, 0.03, 0.5, None),
        (3, 1, 100, 0.07, 0.06, 0.1, 100),
        (4, 2, 1, 1.0, 0.5, 0.9, 1),
        (5, 2, 500, 0.02, 0.001, 0.1, 2**63 - 1),
        (6, 99, 10, 0.1, 0.05, 0.1, 10),
        (7, None, None, 0.1, 0.05, 0.1, None),
        (8, 3, 0, 0.1, 0.05, 0.1, 0),
        (9, 3, 50, math.nan, 0.05, 0.1, -5),
        (10, 3, 50, 0.1, 0.1, 1.0, 200),
        (11, 5, None, None, None, None, None),
    ],
}


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all standard tables. With ``empty``, only the run parameter tables have rows."""
    tables = {
        name: [] if empty else rows for name, rows in _generate_data_rows().items()
    }
    for name, rows in {**tables, **_RUN_PARAMETERS}.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], rows), table_path(str(output_dir), name)
        )
    return str(output_dir)
