"""Jobs that clean, split and prepare the labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import TRANSACTIONS, UNKNOWN
from ..operators import features as feat
from ..operators import labels as lab
from ..operators import split as spl
from ..operators import synthetic
from ..operators.joins import lookup_side
from ..sources import tables

#: Of several deliveries of a transaction, the greatest by these columns is current.
DELIVERY_ORDER = ["ingest_ts", "event_ts", "merchant", "channel", "amount", "age", "days", "label", "note"]


def clean_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labelled transactions whose raw label reads as class 0 or 1."""
    return lab.clean_labels(tables.txn_history(spark, base))


def quarantine_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labelled transactions that label cleaning drops, with the reason."""
    return lab.quarantine_labels(tables.txn_history(spark, base))


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per clean class, in class order."""
    return lab.label_distribution(clean_labels(spark, base))


def split_rows(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Clean rows with ``is_test`` (about 20%) chosen by a hash of txn_id."""
    return spl.train_test_split(clean_labels(spark, base), seed=seed)


def train_test_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """txn_id and is_test for every clean row."""
    return split_rows(spark, base, seed).select("txn_id", "is_test")


def training_folds(spark: SparkSession, base: str, seed: int = 42, folds: int = 3) -> DataFrame:
    """Training rows (is_test false) with a cross-validation ``fold``."""
    train = split_rows(spark, base, seed).filter(~F.col("is_test")).drop("is_test")
    return spl.fold_assignment(train, seed=seed, folds=folds)


def fold_assignment(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """txn_id and fold (0, 1, 2) for every training row."""
    return training_folds(spark, base, seed).select("txn_id", "fold")


def plant_rule_label(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled transaction with a planted label from a known rule."""
    df = tables.txn_history(spark, base)
    return synthetic.plant_rule_label(df).select(
        "txn_id", "merchant", "channel", "amount", "age", "days", "planted_label"
    )


def inject_missing_values(spark: SparkSession, base: str, column: str = "age", rate: float = 0.02) -> DataFrame:
    """Every labelled transaction with ``column`` blanked at hashed random."""
    df = tables.txn_history(spark, base).select("txn_id", "merchant", "channel", "amount", "age", "days", "label")
    return synthetic.inject_missing_values(df, column, rate)


def category_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Ordered vocabulary of merchant and channel over clean rows."""
    return feat.category_vocabulary(clean_labels(spark, base), TRANSACTIONS.categorical)


def imputation_means(spark: SparkSession, base: str) -> DataFrame:
    """Replacement mean of amount, age and days over clean rows."""
    return feat.numeric_means(clean_labels(spark, base), TRANSACTIONS.numeric)


def unseen_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per categorical input: scoring rows known to, unseen by, or missing from the vocabulary."""
    cols = TRANSACTIONS.categorical
    vocab = feat.category_counts(clean_labels(spark, base), cols).select(
        "column_name", "value", F.lit(True).alias("_known")
    )
    scoring = tables.txn_to_score(spark, base)
    pairs = scoring.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    joined = pairs.join(lookup_side(vocab), on=["column_name", "value"], how="left")
    return joined.groupBy("column_name").agg(
        F.count(F.when(F.col("_known"), F.lit(1))).alias("known"),
        F.count(F.when(F.col("value").isNotNull() & F.col("_known").isNull(), F.lit(1))).alias("unseen"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("missing"),
    )


def _transaction_labels(spark: SparkSession, base: str) -> dict[str, list[str]]:
    cols = TRANSACTIONS.categorical
    return feat.vocabulary_labels(feat.category_counts(clean_labels(spark, base), cols), cols)


def index_categories(spark: SparkSession, base: str) -> DataFrame:
    """Scoring rows with merchant and channel replaced by vocabulary indexes."""
    cols = TRANSACTIONS.categorical
    indexer = feat.category_indexer(_transaction_labels(spark, base), cols)
    return indexer.transform(tables.txn_to_score(spark, base)).select(
        "txn_id", *[f"{c}_idx" for c in cols]
    )


def one_hot_keep(spark: SparkSession, base: str) -> DataFrame:
    """Scoring rows one-hot encoded with an unknown slot per category."""
    cols = TRANSACTIONS.categorical
    labels = _transaction_labels(spark, base)
    indexer = feat.category_indexer(labels, cols)
    indexed = feat.index_sizes(labels, cols).transform(indexer.transform(tables.txn_to_score(spark, base)))
    encoded = feat.fit_one_hot(indexed, cols, keep_unknown=True).transform(indexed)
    return feat.as_arrays(encoded.select("txn_id", *[f"{c}_ohe" for c in cols]), [f"{c}_ohe" for c in cols])


def one_hot_zeros(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows' f2 indexed and one-hot encoded; unseen and NULL give zeros."""
    rows = tables.feature_rows(spark, base)
    labels = feat.vocabulary_labels(feat.category_counts(rows, ["f2"]), ["f2"])
    indexed = feat.index_sizes(labels, ["f2"]).transform(feat.category_indexer(labels, ["f2"]).transform(rows))
    encoded = feat.fit_one_hot(indexed, ["f2"], keep_unknown=False).transform(indexed)
    return feat.as_arrays(encoded.select("row_id", "f2_idx", "f2_ohe"), ["f2_ohe"])


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows with f1, f3 and the integer f4 mean-imputed as doubles."""
    rows = tables.feature_rows(spark, base)
    cols = ["f1", "f3", "f4"]
    prepared = rows.withColumns({c: F.col(c).cast("double") for c in cols})
    model = feat.fit_imputer(prepared, cols)
    return model.transform(prepared).select("row_id", *[f"{c}_imp" for c in cols])


def assemble_keep(spark: SparkSession, base: str) -> DataFrame:
    """Scoring rows' full feature vector from statistics of clean labelled rows."""
    prep = feat.fit_preparation(clean_labels(spark, base), TRANSACTIONS.categorical, TRANSACTIONS.numeric,
                                keep_unknown=True)
    out = prep.transform(tables.txn_to_score(spark, base)).select("txn_id", "features")
    return feat.as_arrays(out, ["features"])


def assemble_strict(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows' vector f1_imp, f2 one-hot slots, f3_imp; fails on missing values."""
    rows = tables.feature_rows(spark, base)
    prep = feat.fit_preparation(rows, ["f2"], ["f1", "f3"], keep_unknown=False,
                                interleave=["f1_imp", "f2_ohe", "f3_imp"])
    return feat.as_arrays(prep.transform(rows).select("row_id", "features"), ["features"])


def export_fields(spark: SparkSession, base: str) -> DataFrame:
    """Input-field rows of the exported gradient-boosted model document."""
    from ..sources.model_tables import transaction_fields

    clean = clean_labels(spark, base)
    labels = feat.vocabulary_labels(feat.category_counts(clean, TRANSACTIONS.categorical),
                                    TRANSACTIONS.categorical)
    means = {r["column_name"]: r["mean"] for r in feat.numeric_means(clean, TRANSACTIONS.numeric).collect()}
    fields = transaction_fields(spark, labels, means, missing_category=UNKNOWN)
    return fields.select("position", "name", "optype", "data_type", "categories", "missing_value", "invalid_value")


def current_transactions(spark: SparkSession, base: str) -> DataFrame:
    """One row per transaction, its latest: replays count once and corrections replace what they correct.

    Of several rows ingested last, the greatest by the other columns is taken.
    Rows are compared whole, so values of different rows never mix.
    """
    rows = tables.txn_history(spark, base)
    latest = rows.groupBy("txn_id").agg(F.max(F.struct(*DELIVERY_ORDER)).alias("latest"))
    return latest.select(*[F.col(c) if c == "txn_id" else F.col(f"latest.{c}") for c in rows.columns])
