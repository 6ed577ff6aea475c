"""Exceptions that report problems with the caller's input."""


class SchemaError(ValueError):
    """A required column is missing or has an unsupported type."""


class MalformedModelError(ValueError):
    """A stored model is internally inconsistent or does not match its label dictionary."""


class TooLargeError(ValueError):
    """A table that must fit in a single process, such as a model, exceeds its size limit."""


class ConvergenceError(RuntimeError):
    """Model fitting did not converge within the iteration limit."""


class StaleOutputError(RuntimeError):
    """A job cannot resume because its input has changed since its output was saved."""


def check_model(condition: bool, message: str) -> None:
    """Raise ``MalformedModelError`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise MalformedModelError(message)
