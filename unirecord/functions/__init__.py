"""Column-level cleaning rules. Every function takes and returns a ``Column``."""

from unirecord.functions.text import (
    blank_to_null,
    fold_accents,
    flatten_given_names,
    is_blank,
    normalize_family_name,
    trim_spaces,
)
from unirecord.functions.dates import DATE_LAYOUTS, date_layout, parse_date, whole_years_between
from unirecord.functions.codes import (
    GENDER_CODES,
    OPT_OUT_TOKENS,
    STATUS_ACTIVE,
    STATUS_RETIRED,
    normalize_status,
    opt_out_flag,
    recode,
    recode_gender,
)
from unirecord.functions.json import to_compact_json

__all__ = [
    "blank_to_null",
    "fold_accents",
    "flatten_given_names",
    "is_blank",
    "normalize_family_name",
    "trim_spaces",
    "DATE_LAYOUTS",
    "date_layout",
    "parse_date",
    "whole_years_between",
    "GENDER_CODES",
    "OPT_OUT_TOKENS",
    "STATUS_ACTIVE",
    "STATUS_RETIRED",
    "normalize_status",
    "opt_out_flag",
    "recode",
    "recode_gender",
    "to_compact_json",
]
