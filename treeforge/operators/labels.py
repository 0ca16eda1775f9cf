"""Label cleaning: keep rows whose raw label reads as 0 or 1, set the rest aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import clean_label, label_reason

CLEAN_COLUMNS = ["txn_id", "merchant", "channel", "amount", "age", "days", "label", "event_ts", "ingest_ts"]


def with_label_check(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``_clean_label`` (int or NULL) and ``_label_reason`` (NULL when clean)."""
    return df.withColumns({"_clean_label": clean_label(F.col(label)), "_label_reason": label_reason(F.col(label))})


def clean_labels(df: DataFrame, label: str = "label", columns: list[str] | None = None) -> DataFrame:
    """Rows whose label is clean, with the label as an integer; repeats kept."""
    cols = columns or [c for c in CLEAN_COLUMNS if c in df.columns]
    checked = with_label_check(df, label).filter(F.col("_label_reason").isNull())
    return checked.select(*[F.col("_clean_label").alias(label) if c == label else F.col(c) for c in cols])


def quarantine_labels(df: DataFrame, label: str = "label", key: str = "txn_id") -> DataFrame:
    """Rows whose label is not clean: key, raw label and the reason."""
    checked = with_label_check(df, label).filter(F.col("_label_reason").isNotNull())
    return checked.select(F.col(key), F.col(label), F.col("_label_reason").alias("reason"))


def label_distribution(clean: DataFrame, label: str = "label") -> DataFrame:
    """Rows per clean class, ascending by class."""
    return clean.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).orderBy(label)
