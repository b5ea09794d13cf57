"""Test row validation and derived columns in event cleaning."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import combinations, product

from cartlens.operators.cleaning import annotate
from cartlens.schema import DELIVERY_SCHEMA, LOG_FIELDS, REQUIRED_FIELDS
from tests.awkward import BAD_TIMES
from tests.support import action, events_of, frame, rows_of


def parse_time_strict(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text)))
    except ValueError:
        return None


def corrupted_variants(text: str) -> set[str]:
    """Generate synthetic corruptions of ``text`` by replacing or deleting characters at each pair of positions."""
    replacements = ["", "0", "6", " ", "-", "+", ":", ".", "T", "Z", "\n", "\x7f", "é"]
    return {
        text[:i] + first_char + text[i + 1 : j] + second_char + text[j + 1 :]
        for i, j in combinations(range(len(text)), 2)
        for first_char, second_char in product(replacements, repeat=2)
    }


def test_timestamp_parsing_matches_strict_parser(spark):
    years = ("0000", "0001", "1582", "1900", "2024")
    calendar_cases = [
        f"{year}-{day} 02:30:00" for year in years for day in ("02-29", "10-10")
    ]
    unpadded_times = [
        "2025-3-4 1:2:3+1:00",
        "2025-03-04 1:2:3+01",
        "2025-03-04 1:2:3.45",
        "+2025-3-04 01:02:03",
    ]
    dst_transitions = ["2025-03-09 02:30:00", "2025-11-02 01:30:00"]
    texts = [
        None,
        "9999-12-31 23:59:59",
        *BAD_TIMES,
        *calendar_cases,
        *unpadded_times,
        *dst_transitions,
    ]
    texts += corrupted_variants("2024-02-29 23:59:59")
    log_df = frame(spark, [(text, *action(0)[1:]) for text in texts], DELIVERY_SCHEMA)

    parsed_rows = rows_of(
        annotate(log_df).select("event_time", "event_ts", "event_date", "event_hour")
    )

    assert len(parsed_rows) == len(texts)
    for text, *actual in parsed_rows:
        expected = parse_time_strict(text)
        assert actual == (
            [expected, expected.date(), expected.hour] if expected else [None] * 3
        ), repr(text)


def test_only_price_and_quantity_are_nullable(spark):
    valid_row = action(0, behavior="buy")
    rows = [
        (*valid_row[:index], None, *valid_row[index + 1 :])
        for index in range(len(LOG_FIELDS))
    ]
    valid_df = events_of(spark, rows)
    assert rows_of(valid_df.select("price", "quantity", "pay_amount")) == [
        (None, 1, None),
        (10.0, None, None),
    ]
    assert valid_df.dropna(subset=list(REQUIRED_FIELDS)).count() == 2


def test_pay_amount_is_zero_unless_behavior_is_exactly_buy(spark):
    rows = [
        action(0, behavior=code, price=2.5, quantity=-2)
        for code in ("buy", "Buy", "buy ", "cart", "")
    ]
    assert rows_of(events_of(spark, rows).select("pay_amount")) == [
        (-5.0,),
        (0.0,),
        (0.0,),
        (0.0,),
        (0.0,),
    ]
