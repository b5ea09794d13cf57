"""Small test tables dense with edge cases. All rows, including the malformed ones, are synthetic.

Low user and item cardinality makes key collisions common, timestamps fall on and around every query boundary,
and amounts are multiples of 0.25, so floating-point sums and ties are exact.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import timezone
from pathlib import Path

from cartlens.schema import DELIVERY_SCHEMA, LISTING_SCHEMA, LOG_FIELDS
from tests.support import DAY, HOUR, action, at, write_table

USERS = (
    ["guest"] * 12 + [f"u{number}" for number in range(20)] + ["U1", "u1 ", "", "🙂"]
)
ITEMS = ["hit"] * 6 + [f"i{number}" for number in range(9)] + ["", "ｉ１", "🎁"]
CATEGORIES = ["toys"] * 5 + [
    "图书,音像",
    "图书,音像",
    '27" screens',
    " toys",
    "",
    "long" * 300,
]
BEHAVIORS = ["pv"] * 9 + [
    "fav",
    "fav",
    "cart",
    "cart",
    "cart",
    "buy",
    "buy",
    "buy",
    "buy",
    "PV",
    "share",
]
PROVINCES = ["north"] * 4 + [f"p{number}" for number in range(10)] + ["南省", " "]
PRICES = [None, -2.5, 0.0, 0.25, 10.0, 10.0, 49.75, 50.0, 200.0, 999.5, 1000.0]
QUANTITIES = [None, -1, 0, 1, 1, 1, 2, 40]
DAYS = [0, 0, 1, 2, 6, 7, 8, 9, 14, 28, 29, 30, 31, 37, 38, 44, 45]
SECONDS = [
    0,
    0,
    1,
    59,
    60,
    1800,
    1801,
    HOUR,
    HOUR + 1,
    2 * HOUR + 1800,
    DAY - 1801,
    DAY - 1800,
    DAY - 1,
]
DELAYS = [
    0,
    0,
    0,
    0.5,
    -0.5,
    3,
    3,
    -2 * HOUR,
    2 * HOUR,
    2 * HOUR + 0.5,
    -2 * HOUR - 1,
    3 * DAY,
]
BAD_TIMES = [
    "",
    "soon",
    "2025-3-4 01:02:03",
    "2025-03-04",
    "2025-03-04 01:02",
    "2025-03-04T01:02:03",
    "2025/03/04 01:02:03",
    "2025-03-04 01:02:03.5",
    "2025-03-04 01:02:03Z",
    " 2025-03-04 01:02:03",
    "2025-03-04 01:02:03 ",
    "2025-02-29 01:02:03",
    "2025-13-01 01:02:03",
    "2025-03-04 24:00:00",
    "2025-03-04 23:59:60",
    "0000-00-00 00:00:00",
    "２０２５-03-04 01:02:03",
]
HEADER = ",".join(LOG_FIELDS)


def log_rows(num_events: int, seed: int, days: list[int] = DAYS) -> list[tuple]:
    """Generate log rows in arrival order, including null fields, malformed timestamps and duplicates."""
    rng = random.Random(seed)
    rows = []
    for _ in range(num_events):
        offset_seconds = rng.choice(days) * DAY + rng.choice(SECONDS)
        attributes = map(
            rng.choice,
            (USERS, ITEMS, CATEGORIES, BEHAVIORS, PROVINCES, PRICES, QUANTITIES),
        )
        fields = [
            rng.choice(BAD_TIMES) if rng.random() < 0.03 else str(at(offset_seconds)),
            *attributes,
        ]
        if rng.random() < 0.08:
            fields[rng.randrange(len(fields))] = None
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            rows.append(
                (
                    *fields,
                    at(offset_seconds + rng.choice(DELAYS)).replace(
                        tzinfo=timezone.utc
                    ),
                )
            )
    return sorted(rows, key=lambda row: row[-1])


def _history() -> list[tuple]:
    burst_over_midnight = [
        action(DAY - 30 + second, "robot", f"i{second % 9}")
        for second in range(0, 90, 2)
    ]
    duplicates = [action(5, "u2", "i2", "cart")] * 30 + [
        action(9, "u2", "i2", "buy")
    ] * 200
    null_price_purchase = [
        action(7, "u3", "gift", "buy", category="vouchers", province="isle", price=None)
    ]
    isolated_view = [action(20 * DAY, "loner", "shelf-warmer")]
    rows = (
        log_rows(2500, seed=1)
        + burst_over_midnight
        + duplicates
        + null_price_purchase
        + isolated_view
    )
    return sorted(rows, key=lambda row: row[-1])


def csv_line(row: tuple) -> str:
    cells = ("" if value is None else str(value) for value in row[: len(LOG_FIELDS)])
    return ",".join(
        '"{}"'.format(cell.replace('"', '\\"')) if set(cell) & set(',"') else cell
        for cell in cells
    )


def csv_files() -> dict[str, list[str]]:
    """Return the lines of each test CSV file, keyed by file name."""
    well_formed = [csv_line(row) for row in log_rows(300, seed=3)]
    prefix = "2025-03-04 01:02:03,u1,i1,toys,buy,north"
    numeric_cases = [
        "¥12.00,1",
        '"1,299.00",1',
        "1e2,2.0",
        ".5,4294967296",
        "12d,+3",
        "-4.,-2",
        '"",""',
        "1,1,extra,more",
    ]
    edge_cases = ["", "   ", "\t", " \t ", ",,,,,,,", ",", prefix, prefix[:22], HEADER]
    edge_cases += [f"{prefix},{pair}" for pair in numeric_cases]
    return {
        "plain.csv": [HEADER, *well_formed[:200], *edge_cases],
        "marked + spaced.csv": [
            "\N{BYTE ORDER MARK}" + HEADER.upper(),
            *well_formed[200:250],
        ],
        "late-header.csv": [
            "",
            "  ",
            HEADER,
            *well_formed[250:280],
            '"2025-03-04 01:02:03","u1","i1","a,b","pv","north",,',
        ],
        "swapped.csv": [
            HEADER.replace("price,quantity", "quantity,price"),
            *well_formed[280:],
        ],
        "short-header.csv": ["event_time,user_id", well_formed[0]],
        "header-only.csv": [HEADER],
        "blank.csv": ["", " "],
    }


def write_csv_files(folder: Path, files: dict[str, list[str]]) -> Path:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return folder


def _listings() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for change_id in range(150):
        offset_seconds = rng.choice([-9, *DAYS]) * DAY + rng.choice(
            [0, 0, 0.5, 1, 1800]
        )
        item = rng.choice(
            [*ITEMS[:-3], "shelf-warmer", "never-seen", "never-seen-either"]
        )
        state = (
            rng.random() < 0.8,
            rng.choice(["toys", "toys", None]),
            rng.choice([10.0, 10.0, 50.0, None]),
        )
        change = (
            change_id,
            item,
            at(offset_seconds).replace(tzinfo=timezone.utc),
            *state,
            rng.choice(["a", "b", None]),
        )
        rows += [change] * rng.choice([1, 1, 1, 2])
    return rows


def _warehouse_events() -> list[tuple]:
    rng = random.Random(5)
    props = [
        '{"k": 1}',
        '{"k": 2}',
        '{"k": -7}',
        '{"j": 1, "k": 3}',
        '{"k": 99}',
        '{"k": null}',
        '{"k": 1',
        "",
        None,
    ]
    props += [
        '{"k": 1}}',
        '{"k": 1} junk }',
        '{"k": 1}{"k": 2}',
        '{"k": 1}, {"k": 3}]',
        '[{"k": 1}]',
        ' {"k": 3}\n',
    ]
    event_types = ["view", "click", "signup", "purchase", "error", "View", None]
    choices = (
        [at(0.25), at(DAY), at(DAY), None],
        [1, 1, 2, 3, 9, None],
        event_types,
        PRICES,
        props,
    )
    return [(number // 2, *map(rng.choice, choices)) for number in range(400)]


def non_finite_rows() -> list[tuple]:
    """Return rows with NaN or infinite prices, on dates and in categories that also have valid sales."""
    return [
        action(
            day * DAY + 1,
            f"u{day}",
            f"i{day}",
            behavior,
            category=category,
            province=f"p{day}",
            price=price,
        )
        for day, category, price in [
            (1, "toys", math.nan),
            (6, " toys", math.inf),
            (8, "", -math.inf),
        ]
        for behavior in ("pv", "buy")
    ]


def write_tables(
    folder: Path, *, empty: bool = False, more_log: Sequence[tuple] = ()
) -> str:
    """Write all query input tables to ``folder`` and return its path. If ``empty`` is set, the tables have no rows."""
    lines = [
        (name, line_no, text)
        for name, texts in csv_files().items()
        for line_no, text in enumerate(texts, 1)
    ]
    tables = {
        "user_behavior": ([*_history(), *more_log], DELIVERY_SCHEMA),
        "behavior_delta": (
            log_rows(300, seed=2, days=[3, 44, 45, 46, 47]) + _history()[-60:],
            DELIVERY_SCHEMA,
        ),
        "behavior_lines": (
            lines[::-1],
            "file_name string, line_no bigint, line_text string",
        ),
        "item_listings": (_listings(), LISTING_SCHEMA),
        "provinces": (
            [("north", "N"), ("p1", "N"), ("p2", "S"), ("p3", None), ("nowhere", "W")],
            "province string, area string",
        ),
        "events": (
            _warehouse_events(),
            "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
        ),
        "part": (
            [(1, "SMALL"), (2, None), (3, "LARGE"), (-7, "SMALL")],
            "p_partkey bigint, p_type string",
        ),
        "customer": ([(1, 0), (2, 1), (3, None)], "c_custkey bigint, c_nationkey int"),
        "nation": ([(0, "EAST"), (1, "WEST")], "n_nationkey int, n_name string"),
    }
    for name, (rows, schema) in tables.items():
        write_table(folder / f"{name}.parquet", [] if empty else rows, schema)
    return str(folder)
