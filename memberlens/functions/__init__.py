"""Native Spark column expressions used by the operators."""

from memberlens.functions.birthdays import (
    age_on,
    as_date,
    horizon_date,
    month_day,
    parse_birth_date,
)
from memberlens.functions.network import (
    class_c_octet,
    is_well_formed_ipv4,
    prefix24,
    prefix24_code,
    prefix24_from_code,
)
from memberlens.functions.text import count_char, is_bad_int, strict_int

__all__ = [
    "age_on",
    "as_date",
    "class_c_octet",
    "count_char",
    "horizon_date",
    "is_bad_int",
    "is_well_formed_ipv4",
    "month_day",
    "parse_birth_date",
    "prefix24",
    "prefix24_code",
    "prefix24_from_code",
    "strict_int",
]
