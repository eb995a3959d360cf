"""Exceptions that abort a load before any data is written."""


class InvalidFileError(ValueError):
    """Raised when an input file has an invalid name, header or content."""


class EmptyInputError(ValueError):
    """Raised when an input that should contain rows is empty."""


class ConstraintError(ValueError):
    """Raised when new rows would violate a table's not-null, length or key constraint."""
