"""Exceptions for errors that the caller can fix."""


class InputError(ValueError):
    """Raised when the input is invalid and the run must not continue."""
