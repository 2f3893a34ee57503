"""Exceptions that callers may want to handle separately."""


class InvalidTrainingDataError(ValueError):
    """Raised when the training data is empty, is missing a class, or has no variance."""
