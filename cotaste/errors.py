"""Exceptions raised by the library."""


class CotasteError(Exception):
    """Base class for all library exceptions."""


class SchemaError(CotasteError):
    """A required input column is missing or has a type that cannot be cast losslessly."""


class MalformedInputError(CotasteError):
    """A job running in strict mode encountered a malformed line."""


class PathError(CotasteError):
    """An input path is missing, or writing an output would overwrite other data."""


class StageError(CotasteError):
    """A stage of a staged run failed; later stages were not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class BatchOrderError(CotasteError):
    """A batch arrived out of order: the table already contains a later batch."""


class ConvergenceError(CotasteError):
    """An iterative algorithm hit its iteration limit before converging to the requested tolerance."""
