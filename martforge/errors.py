"""Exceptions and warnings raised by martforge."""


class MartforgeError(Exception):
    """Base class for martforge errors."""


class ConfigurationError(MartforgeError):
    """A setting or declaration is missing or invalid."""


class SchemaMismatchError(MartforgeError):
    """A declared column is missing from a source or has the wrong data type."""


class TableNotFoundError(MartforgeError):
    """No table has been published at the given location."""


class ConcurrentWriteError(MartforgeError):
    """Another job published the same table while this one was writing it."""


class ValidationFailed(MartforgeError):
    """A data quality or reconciliation check failed."""


class ConvergenceError(UserWarning):
    """Model fitting reached the iteration limit before converging."""
