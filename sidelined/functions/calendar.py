"""Season, date and age expressions. All are independent of the session time zone."""

from sidelined.functions.sql import case_when, literal

# Two-digit years up to and including the pivot map to the 2000s, later ones to the 1900s.
CENTURY_PIVOT = 49

# A new season starts on the first day of this month.
SEASON_START_MONTH = 7

_YEAR_PATTERN = "[0-9][0-9](?:[0-9][0-9])?+"
_SEASON_PATTERN = rf"\A{_YEAR_PATTERN}(?:/{_YEAR_PATTERN})?+\z"
_PADDED_SEASON_PATTERN = (
    rf"(?U)\A\s*+{_YEAR_PATTERN}\s*+(?:/\s*+{_YEAR_PATTERN}\s*+)?+\z"
)
_TIMESTAMP_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *+\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def normalize_season_name(name: str) -> str:
    """Strip whitespace from a season name. Return null unless it is one year or two slash-separated years."""
    return case_when(
        [
            (f"{name} RLIKE {literal(_SEASON_PATTERN)}", name),
            (
                f"{name} RLIKE {literal(_PADDED_SEASON_PATTERN)}",
                f"regexp_replace({name}, '[^0-9/]', '')",
            ),
        ]
    )


def season_start_year(season: str, pivot: int = CENTURY_PIVOT) -> str:
    """Return the start year of a normalized season name: ``99/00``, ``99/2000`` and ``1999/00`` all give 1999."""
    short_year = f"int(substr({season}, 1, 2))"
    end_year = f"int(substr({season}, 4))"
    return case_when(
        [
            (
                f"substr({season}, 3, 1) NOT IN ('', '/')",
                f"int(substr({season}, 1, 4))",
            ),
            (
                f"length({season}) = {len('YY/YYYY')}",
                f"{end_year} - pmod({end_year} - {short_year}, 100)",
            ),
        ],
        otherwise=f"{short_year} + IF({short_year} <= {pivot}, 2000, 1900)",
    )


def parse_timestamp(text: str, strict: bool = False) -> str:
    """Parse ``YYYY-MM-DD`` with an optional ``HH:MM:SS``. Invalid input returns null, or raises if ``strict``."""
    parsed = f"IF({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    if not strict:
        return parsed
    return f"IF({text} IS NULL, NULL, coalesce({parsed}, raise_error(concat('unreadable date: ', {text}))))"


def season_id_from_timestamp(timestamp: str) -> str:
    """Return the start year of the season that contains the timestamp."""
    return f"(year({timestamp}) - int(month({timestamp}) < {SEASON_START_MONTH}))"


def age_in_season(season_id: str, date_of_birth: str) -> str:
    """Compute age as season start year minus birth year, ignoring month and day."""
    return f"double({season_id} - year({date_of_birth}))"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to seconds since the Unix epoch."""
    return f"CAST({timestamp} - {_EPOCH} AS BIGINT)"


def from_epoch_seconds(seconds: str) -> str:
    """Convert seconds since the Unix epoch to a ``TIMESTAMP_NTZ``, flooring fractional seconds."""
    return f"{_EPOCH} + CAST(bigint(floor({seconds})) AS INTERVAL SECOND)"
