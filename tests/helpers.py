import math

import duckdb

TABLES = ["txn_history", "txn_to_score", "feature_rows", "holdout_scores", "model_docs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(value, digits: int = 9):
    """Comparable form of a cell: doubles rounded to significant digits, lists element-wise."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist(), digits)
    return value


def rows_of(records, digits: int = 9):
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=repr)
