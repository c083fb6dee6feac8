"""Column -> Column helpers. All run as native Spark expressions."""

from starloom.functions.dates import (
    calendar_parts,
    epoch_ms_to_timestamp,
    epoch_ms_to_whole_second,
    parse_date_digits,
    sas_days_to_date,
    utc_day,
)
from starloom.functions.numeric import int_text, number_text, round_half_even, truncate_or_zero
from starloom.functions.similarity import lcs_score, normalize_for_match
from starloom.functions.text import split_last, strip, truncate

__all__ = [
    "calendar_parts", "epoch_ms_to_timestamp", "epoch_ms_to_whole_second", "parse_date_digits",
    "sas_days_to_date", "utc_day", "int_text", "number_text", "round_half_even",
    "truncate_or_zero", "lcs_score", "normalize_for_match", "split_last", "strip", "truncate",
]
