"""Validation errors raised before a job writes any output."""


class InputError(ValueError):
    """A job's inputs or arguments are invalid."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""


class InvalidRowsError(InputError):
    """An input contains rows that fail validation."""
