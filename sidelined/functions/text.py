"""Text normalization and strict number parsing."""

from sidelined.functions.sql import literal

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def normalize_text(text: str) -> str:
    """Lowercase text and trim Unicode whitespace. Plain ``trim`` would leave tabs and non-breaking spaces."""
    return f"btrim(lower({text}), {literal(WHITESPACE)})"


def parse_decimal(text: str) -> str:
    """Parse a decimal number, or return null. A plain cast would also accept ``7d``, ``NaN`` and ``Infinity``."""
    return f"IF({text} RLIKE {literal(_DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer, or return null. Single-byte input skips the regex, since it only casts if a digit."""
    return f"IF(octet_length({text}) = 1 OR {text} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"


def form_decode(text: str) -> str:
    """Decode form-urlencoded text, leaving malformed percent escapes unchanged."""
    decoded = (
        f"url_decode(regexp_replace({text}, {literal(_INVALID_ESCAPE_PATTERN)}, '%25'))"
    )
    return f"IF(contains({text}, '%'), {decoded}, replace({text}, '+', ' '))"
