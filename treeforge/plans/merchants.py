"""Jobs that look at merchants over both transaction feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_side
from ..operators.merchants import canonical_spellings, label_rates_as_known, replace_spellings
from ..session import run_dir, ship_package, stored
from ..sources import tables
from .preparation import DELIVERY_ORDER, current_transactions


def harmonize_merchants(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The canonical spelling of every merchant name; both feeds are written with it under ``output``."""
    ship_package(spark)
    feeds = {"txn_history": tables.txn_history(spark, base), "txn_to_score": tables.txn_to_score(spark, base)}
    names = feeds["txn_history"].select("merchant").union(feeds["txn_to_score"].select("merchant"))
    spellings = stored(spark, canonical_spellings(names), "merchant_spellings")
    changed = lookup_side(spellings.where("merchant <> canonical"))
    path = output or run_dir(spark, "harmonized")
    for name, rows in feeds.items():
        replace_spellings(rows, changed).write.mode("overwrite").parquet(tables.table_path(path, name))
    return spellings


def merchant_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction's merchant label rate, from the labels that had arrived when it happened."""
    columns = ["txn_id", "merchant", "event_ts"]
    history = current_transactions(spark, base).select(F.lit("history").alias("source"), *columns, F.lit(True).alias("own"))
    new = tables.txn_to_score(spark, base).select(F.lit("to_score").alias("source"), *columns, F.lit(False).alias("own"))
    return label_rates_as_known(tables.txn_history(spark, base), history.unionByName(new), DELIVERY_ORDER)
