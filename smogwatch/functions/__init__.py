"""Column expressions: text cleaning, risk classes and reproducible draws."""

from smogwatch.functions.cleaning import (
    clean_comment,
    date_token,
    is_bad_number,
    is_decimal_text,
    parse_day_first_date,
    parse_decimal,
    parse_flag,
    parse_int,
)
from smogwatch.functions.risk import RISK_BOUNDS, RISK_NAMES, risk_class, risk_name
from smogwatch.functions.draws import hash_draw

__all__ = [
    "clean_comment",
    "date_token",
    "is_bad_number",
    "is_decimal_text",
    "parse_day_first_date",
    "parse_decimal",
    "parse_flag",
    "parse_int",
    "RISK_BOUNDS",
    "RISK_NAMES",
    "risk_class",
    "risk_name",
    "hash_draw",
]
