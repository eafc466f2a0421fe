"""Governed finance, marketing and personnel data products for a restaurant chain, built on Spark."""

from datetime import date

# End of the last fiscal year. Jobs that age or expire rows default to this date rather than the
# system clock, so reruns are reproducible.
DEFAULT_AS_OF = date(2025, 12, 31)
