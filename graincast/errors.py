"""Exceptions that fail a job rather than let it publish incorrect results."""


class GraincastError(Exception):
    """Base class for all library-specific errors."""


class InputError(GraincastError):
    """An input is missing, lacks a required column or contains invalid values."""


class OutputError(GraincastError):
    """An output or scratch location cannot be written safely."""


class NotEnoughDataError(GraincastError):
    """The inputs are valid but yield no proxy rows, no training rows or no weeks to forecast."""
