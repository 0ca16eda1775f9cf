"""Planted labels and planted missing values over real inputs.

Both give training and scoring a known answer on real rows: a label from a
known rule plus hashed noise, or blanks at hashed random positions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import hashed_uniform

# The planted rule: 0.02 * max(amount, 0) + channel term + merchant term + noise > 2.6.
AMOUNT_WEIGHT = 0.02
ONLINE_TERM = 1.2
OTHER_CHANNEL_TERM = 0.2
MERCHANT_SUFFIXES = (" Shop", " Market")
MERCHANT_TERM = 0.5
THRESHOLD = 2.6


def plant_rule_label(df: DataFrame, key: str = "txn_id", out: str = "planted_label") -> DataFrame:
    """Add the planted label; NULL when amount is NULL or NaN."""
    amount = F.col("amount")
    online = F.coalesce(F.col("channel") == F.lit("online"), F.lit(False))
    suffix = F.lit(False)
    for s in MERCHANT_SUFFIXES:
        suffix = suffix | F.coalesce(F.col("merchant").endswith(s), F.lit(False))
    noise = (hashed_uniform("noise", key) - F.lit(0.5)) * F.lit(math.sqrt(3.0))
    score = (
        F.lit(AMOUNT_WEIGHT) * F.greatest(amount, F.lit(0.0))
        + F.when(online, F.lit(ONLINE_TERM)).otherwise(F.lit(OTHER_CHANNEL_TERM))
        + F.when(suffix, F.lit(MERCHANT_TERM)).otherwise(F.lit(0.0))
        + noise
    )
    label = F.when(amount.isNull() | F.isnan(amount), F.lit(None).cast("int")).otherwise(
        F.when(score > F.lit(THRESHOLD), F.lit(1)).otherwise(F.lit(0))
    )
    return df.withColumn(out, label)


def inject_missing_values(df: DataFrame, column: str = "age", rate: float = 0.02, key: str = "txn_id") -> DataFrame:
    """Blank ``column`` where the hashed uniform u('null') is below ``rate``."""
    blank = hashed_uniform("null", key) < F.lit(float(rate))
    return df.withColumn(column, F.when(blank, F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column)))
