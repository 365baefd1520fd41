"""Strict parsers for numbers, labels, timestamps and CSV lines.

Malformed input yields null and never raises an error.
"""

from __future__ import annotations

from riskloom.functions.expressions import text

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def _matches(value: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {text(anchored_pattern)})"


def parse_number(value: str, exponent: bool = False) -> str:
    """Parse a decimal string as a double, optionally allowing scientific notation."""
    pattern = _DECIMAL + _EXPONENT if exponent else _DECIMAL
    return f"IF({_matches(value, pattern)}, try_cast({value} AS DOUBLE), NULL)"


def parse_whole_number(value: str) -> str:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return f"IF({_matches(value, '[+-]?[0-9]++')}, try_cast({value} AS BIGINT), NULL)"


def parse_label(value: str) -> str:
    """Parse exactly ``'0'`` or ``'1'`` as an integer label."""
    return f"CASE {value} WHEN '0' THEN 0 WHEN '1' THEN 1 END"


def parse_moment(value: str) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]``, separated by ``T`` or a space, as TIMESTAMP_NTZ."""
    return (
        f"IF({_matches(value, _TIMESTAMP)}, try_cast({value} AS TIMESTAMP_NTZ), NULL)"
    )


def csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, or return null if a quote is unterminated."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {text(f'({_FIELD}),')}, 1)"
    quoted_pattern = text(rf'(?s)\A"({_QUOTED_TEXT})"(.*)')
    content, suffix = (
        f"regexp_extract(field, {quoted_pattern}, {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({content}, '""', '"'), {suffix})"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {_matches(line, f"{_FIELD}(?:,{_FIELD})*+")}
        THEN transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field))
    END"""
