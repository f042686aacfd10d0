"""Minimal readers and writers for single files, called inside Spark tasks."""


class CorruptFileError(ValueError):
    """The file is truncated, malformed or not in the expected format. Jobs record the error and continue."""
