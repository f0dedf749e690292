"""Custom exceptions raised by the library."""


class DataQualityError(Exception):
    """Raised when data fails a quality check required before it is stored or published."""
