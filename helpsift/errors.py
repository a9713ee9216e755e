"""Custom exceptions raised by helpsift jobs."""


class HelpsiftError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class InputError(HelpsiftError, ValueError):
    """Raised for an invalid input or setting, such as a missing column, file or class, or a bad parameter."""


class CheckFailed(HelpsiftError):
    """Raised when the data is readable but fails a validation check that the caller asked to enforce."""
