"""Exceptions that callers are expected to handle."""


class CardlakeError(Exception):
    """Base class for all errors that the library raises explicitly."""


class SettingsError(CardlakeError):
    """Raised when a job's settings are missing or invalid."""


class InputError(CardlakeError):
    """Raised when an input is missing or too corrupt for the job to continue."""
