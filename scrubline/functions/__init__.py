"""Column-level value rules: each takes and returns a ``pyspark.sql.Column``."""

from scrubline.functions.text import (
    NULL_TOKENS,
    blank_or_null,
    has_non_ascii,
    is_padded,
    null_if_token,
    strip_whitespace,
    title_case,
    trim_spaces,
)
from scrubline.functions.dates import (
    ISO_DATE,
    ORDER_DATE_FORMATS,
    SCREEN_DATE_FORMATS,
    SHIP_DATE_FORMATS,
    BIRTH_DATE_FORMATS,
    epoch_seconds_to_date,
    parse_date,
    parse_date_or_epoch,
)
from scrubline.functions.numbers import (
    COUNT_WORDS,
    clamp,
    count_or_default,
    count_from_text,
    money,
    number,
    number_phrase_value,
)
from scrubline.functions.lookup import lookup, recode
from scrubline.functions.user import apply_scalar

__all__ = [
    "NULL_TOKENS",
    "blank_or_null",
    "has_non_ascii",
    "is_padded",
    "null_if_token",
    "strip_whitespace",
    "title_case",
    "trim_spaces",
    "ISO_DATE",
    "ORDER_DATE_FORMATS",
    "SCREEN_DATE_FORMATS",
    "SHIP_DATE_FORMATS",
    "BIRTH_DATE_FORMATS",
    "epoch_seconds_to_date",
    "parse_date",
    "parse_date_or_epoch",
    "COUNT_WORDS",
    "clamp",
    "count_or_default",
    "count_from_text",
    "money",
    "number",
    "number_phrase_value",
    "lookup",
    "recode",
    "apply_scalar",
]
