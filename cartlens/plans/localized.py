"""The seven localized business reports, with Chinese table names and column headers.

Unlike the standard reports, these include incomplete rows: a row is excluded only from tables whose
grouping key it lacks, and sums with no non-null values default to 0.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import behavior_label
from cartlens.operators.cleaning import annotate
from cartlens.plans import reports
from cartlens.plans.reports import Report, build_reports

OVERALL = replace(reports.OVERALL, nulls_as_zero=True)
DAILY = replace(reports.DAILY, nulls_as_zero=True)
CATEGORY = Report(
    ("category",),
    ("pv", "uv", "sales_volume", "gmv"),
    best_first=("gmv",),
    nulls_as_zero=True,
)
PROVINCE = replace(reports.PROVINCE, nulls_as_zero=True)
HOURLY = replace(reports.HOURLY, nulls_as_zero=True)
TOP_ITEMS = replace(reports.TOP_ITEMS, nulls_as_zero=True)
BEHAVIOR = Report(("label",), ("events",), best_first=("events",))

# Report definitions, keyed by published table name.
TABLES = {
    "整体统计": OVERALL,
    "每日统计": DAILY,
    "类目统计": CATEGORY,
    "省份统计": PROVINCE,
    "小时统计": HOURLY,
    "商品销售额前十": TOP_ITEMS,
    "行为类型统计": BEHAVIOR,
}

# Localized headers, keyed by column name.
HEADERS = {
    "event_date": "日期",
    "event_hour": "小时",
    "item_id": "商品编号",
    "category": "商品类目",
    "province": "省份",
    "label": "行为名称",
    "total_events": "总行为数",
    "events": "行为总数",
    "pv": "浏览量",
    "uv": "独立用户数",
    "buy_events": "购买次数",
    "orders": "订单数",
    "sales_volume": "销售件数",
    "gmv": "成交总额",
    "buy_conversion_rate": "购买转化率",
}
BEHAVIOR_HEADERS = {**HEADERS, "events": "行为次数"}

_NUMBER_FORMATS = {"gmv": "%.2f", "buy_conversion_rate": "%.4f"}


def labelled_rows(raw_log: DataFrame) -> DataFrame:
    """Add time columns, the payment amount and a behaviour ``label`` to every row of the raw log."""
    return annotate(raw_log).withColumn("label", behavior_label(F.col("behavior")))


def build_tables(raw_log: DataFrame) -> dict[str, DataFrame]:
    """Build all seven tables in one scan of the raw log, keeping the English column names."""
    return build_reports(labelled_rows(raw_log), TABLES)


def format_for_export(table_name: str, df: DataFrame) -> DataFrame:
    """Apply Chinese headers, and use fixed-point formatting to avoid scientific notation such as ``1.2E7``."""
    headers = BEHAVIOR_HEADERS if TABLES[table_name] is BEHAVIOR else HEADERS
    formatted_cols = {
        column: F.format_string(pattern, column)
        for column, pattern in _NUMBER_FORMATS.items()
        if column in df.columns
    }
    return df.withColumns(formatted_cols).withColumnsRenamed(headers)
