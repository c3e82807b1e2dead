"""Custom exceptions raised by Wardlight jobs."""


class WardlightError(Exception):
    """Base class for all Wardlight exceptions."""


class MissingInputError(WardlightError):
    """A directory, table or saved artifact does not exist."""


class MissingColumnsError(WardlightError):
    """A table is missing a required column."""


class InvalidSettingsError(WardlightError):
    """A settings file is malformed or invalid."""


class NoUsableRowsError(WardlightError):
    """No rows remain after filtering."""


class TableTooLargeError(WardlightError):
    """A table expected to be small, such as a configuration table, exceeds its size limit."""


class WidthMismatchError(WardlightError):
    """The number of input features differs from what the model expects."""


class TrainingFailedError(WardlightError):
    """No trial produced a usable model."""
