"""Exceptions for job failures that the user can act on."""


class GrantloomError(Exception):
    """Base class for errors with user-facing messages."""


class MissingInputError(GrantloomError, FileNotFoundError):
    """A required file or table does not exist."""


class MissingColumnError(GrantloomError, ValueError):
    """A required column is missing from a file's header."""


class DuplicateKeyError(GrantloomError, ValueError):
    """A load would write duplicate primary keys."""


class WriteConflictError(GrantloomError):
    """A concurrent job modified the warehouse while this job was preparing its update."""
