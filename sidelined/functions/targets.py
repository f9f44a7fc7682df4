"""Numeric expressions for the prediction target: days missed in the following season."""

# Seasons with an absence are the minority class, so they are upweighted by this factor for boosted trees.
INJURED_WEIGHT = 5.0


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise pass lower-bound checks."""
    return f"nanvl({value}, NULL)"


def days_from_log(log_days: str, floor: bool = False) -> str:
    """Invert ``ln(1 + days)``. With ``floor``, clip negative results to 0 while preserving nulls."""
    return (
        f"IF({log_days} <= 0, 0D, expm1({log_days}))" if floor else f"expm1({log_days})"
    )


def injury_indicator(days: str) -> str:
    """Return 1 if any days were missed, else 0. Accepts either days or log-days."""
    return f"int({days} > 0)"


def sample_weight(days: str) -> str:
    """Return the sample weight used to fit boosted trees."""
    return f"IF({days} > 0, {INJURED_WEIGHT}D, 1D)"


def round_days_for_display(days: str) -> str:
    """Round days to one decimal place for display."""
    return f"bround({days}, 1)"


def prediction_message(rounded_days: str, band: str) -> str:
    """Format the response message for a form submission. Return null if there is no prediction."""
    return f"IF({rounded_days} IS NULL, NULL, format_string('Predicted days missed: %.1f, Risk level: %s', {rounded_days}, {band}))"
