"""The exception raised by all readers for invalid input."""


class InputError(ValueError):
    """Raised when an input is missing, unreadable, malformed or lacks a required column."""
