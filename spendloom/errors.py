"""Exceptions that abort a job before it publishes any output."""


class SpendloomError(Exception):
    """Base class for exceptions raised by this package."""


class MissingInputError(SpendloomError):
    """A required file, directory or table does not exist."""


class HeaderError(SpendloomError):
    """A header is missing a required column or has duplicate column names."""


class RejectedRowsError(SpendloomError):
    """Rows were rejected during a load in strict mode."""


class ConstraintError(SpendloomError):
    """A primary key, foreign key or control count check failed."""


class ConcurrentWriteError(SpendloomError):
    """Another job published the same dataset while this one was writing it."""
