"""Exceptions raised when a job's input fails validation."""


class InputError(Exception):
    """The input cannot produce a meaningful result, so the job aborted before writing one."""


class MissingInputError(InputError):
    """A required folder, batch or table is missing or empty."""


class InvalidBatchError(InputError):
    """A batch in the landing folder is invalid and cannot be loaded."""


class NotEnoughHistoryError(InputError):
    """The daily history is too short to train or evaluate a model."""
