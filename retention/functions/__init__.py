"""Column expressions shared by the operators."""

from retention.functions.columns import (
    AS_OF,
    RAW_DATE_LENIENT,
    RAW_DATE_STRICT,
    as_of_literal,
    cast_int,
    days_between,
    hash_sha1,
    key_uniform,
    parse_raw_date,
    title_case,
)
