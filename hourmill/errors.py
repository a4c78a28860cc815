"""Library exceptions. Messages contain names and counts, never row values or credentials."""

from __future__ import annotations


class MissingArguments(ValueError):
    """A job was started without a required argument."""


class KeyViolationError(ValueError):
    """Incoming rows for a keyed table contain a null or duplicate primary key."""


class CommitConflictError(RuntimeError):
    """A commit was aborted after repeated conflicts with concurrent writers."""


class DatabaseError(RuntimeError):
    """A relational database rejected a connection or a statement."""


def require_arguments(**arguments: object) -> None:
    """Raise ``MissingArguments`` if any arguments are ``None`` or blank, listing all of them."""
    missing = [
        name
        for name, value in arguments.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingArguments(f"missing arguments: {', '.join(missing)}")
