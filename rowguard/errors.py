"""Exceptions raised when rowguard rejects a job or a read."""


class RowguardError(Exception):
    """Base class for all rowguard errors."""


class InvalidSettingError(RowguardError, ValueError):
    """A name, identity, tag or folder setting is invalid."""


class InvalidInputError(RowguardError):
    """An input file or table is missing, empty or lacks a required column."""


class PolicyRejectedError(RowguardError):
    """A table that must be protected would be left without a policy."""


class InvalidFlagsError(RowguardError):
    """A strict read found non-integer exclusion flags in the user's crosswalk rows."""


class StatementRejectedError(RowguardError):
    """Sandboxed SQL is not a query, or accesses a resource outside the sandbox."""
