"""Errors raised by the library."""


class DataQualityError(ValueError):
    """Raised when an enforced data quality check fails."""
