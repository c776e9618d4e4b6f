"""Column-level helpers: parsing raw landed text and exact money arithmetic."""

from ledgerline.functions.money import as_units, exact_mean, round_ratio
from ledgerline.functions.parsing import (
    format_utc_time,
    id_text,
    is_plain_decimal,
    parse_price,
    parse_utc_time,
    pull_date,
    utc_date,
    utc_day,
    utc_instant,
)

__all__ = [
    "as_units",
    "exact_mean",
    "round_ratio",
    "format_utc_time",
    "id_text",
    "is_plain_decimal",
    "parse_price",
    "parse_utc_time",
    "pull_date",
    "utc_date",
    "utc_day",
    "utc_instant",
]
