"""Exceptions that fail a job before it can corrupt a table or report incorrect results."""


class CandlehouseError(Exception):
    """Base class for all candlehouse exceptions."""


class SettingsError(CandlehouseError):
    """A required setting is missing or conflicts with another."""


class MissingColumnsError(CandlehouseError):
    """The input is missing a required column."""


class EmptyInputError(CandlehouseError):
    """There are no rows to write, so the target was left unchanged."""


class IncompleteReadError(CandlehouseError):
    """A partition was not read to its end offset, so the target was left unchanged."""


class VersionError(CandlehouseError):
    """The requested version of a published table does not exist."""


class SchemaChangeError(CandlehouseError):
    """A column cannot be added, or is incompatible with the existing table."""


class RowCountError(CandlehouseError):
    """The output row count does not reconcile with the input row count."""


class ConvergenceError(CandlehouseError):
    """A model did not converge to the required tolerance within the iteration limit."""
