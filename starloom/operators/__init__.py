"""DataFrame -> DataFrame building blocks shared by the models."""

from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.loads import insert_ignore, merge_changed, upsert_columns, upsert_last_wins
from starloom.operators.reports import skew_profile, top_k

__all__ = [
    "first_per_key", "last_per_key",
    "insert_ignore", "merge_changed", "upsert_columns", "upsert_last_wins",
    
    "skew_profile", "top_k",
]
