"""Display labels and number formatting for tables and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chinese labels for the behaviour codes.
BEHAVIOR_LABELS = {"pv": "浏览", "fav": "收藏", "cart": "加购", "buy": "购买"}


def behavior_label(behavior: Column) -> Column:
    """Return the Chinese label for a behaviour code, or null if the code is unknown."""
    labels = F.create_map(
        *(F.lit(text) for entry in BEHAVIOR_LABELS.items() for text in entry)
    )
    return F.try_element_at(labels, behavior)


def item_label(item_id: Column, category: Column) -> Column:
    return F.concat(item_id, F.lit("（"), category, F.lit("）"))


def whole_number_text(amount: Column) -> Column:
    """Format an amount without decimals or separators, using half-even rounding."""
    return F.format_string("%.0f", F.bround(amount))


def percent_text(percent: Column) -> Column:
    return F.format_string("%.1f%%", percent)
