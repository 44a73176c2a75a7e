"""Exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when a table or path is invalid for the job, before any output is written."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative method reaches its iteration limit without converging."""
