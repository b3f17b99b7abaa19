"""Text formatting and colours for dashboard cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when

# Card colours keyed by minimum average order value, with a fallback for lower values.
ORDER_VALUE_COLOURS = {200: "#2ECC71", 100: "#F39C12"}
LOW_ORDER_VALUE_COLOUR = "#E74C3C"

# Colours keyed by access grant status, with a fallback for any other status.
STATUS_COLOURS = {"Active": "#22C55E", "Pending": "#F59E0B", "Revoked": "#EF4444"}
OTHER_STATUS_COLOUR = "#94A3B8"


def format_money(amount: Column) -> Column:
    """Format an amount compactly to fit a card: ``$1.25M``, ``$12.5K`` or ``$125.00``."""
    return (
        when(amount >= 1_000_000, format_string("$%,.2fM", amount / 1_000_000))
        .when(amount >= 1_000, format_string("$%,.1fK", amount / 1_000))
        .when(amount >= 0, format_string("$%,.2f", amount))
        .when(amount < 0, format_string("-$%,.2f", -amount))
    )


def format_trend(growth_rate: Column, flat_within: float = 0.05) -> Column:
    """Format a growth rate as an arrow and a percentage, or ``--`` if it is null."""
    arrow = (
        when(growth_rate > flat_within, "▲")
        .when(growth_rate < -flat_within, "▼")
        .otherwise("►")
    )
    return when(growth_rate.isNull(), "--").otherwise(
        format_string("%s %.1f%%", arrow, growth_rate * 100)
    )


def order_value_colour(avg_order_value: Column) -> Column:
    """Map an average order value to green, orange or red."""
    cases = [
        when(avg_order_value >= threshold, colour)
        for threshold, colour in ORDER_VALUE_COLOURS.items()
    ]
    return coalesce(*cases, lit(LOW_ORDER_VALUE_COLOUR))


def status_colour(status: Column) -> Column:
    """Map an access grant status to its colour."""
    cases = [when(status == name, colour) for name, colour in STATUS_COLOURS.items()]
    return coalesce(*cases, lit(OTHER_STATUS_COLOUR))
