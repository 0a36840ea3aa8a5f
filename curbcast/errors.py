"""Exceptions that abort a job. Invalid arguments raise a plain ``ValueError``."""


class DataError(ValueError):
    """The data cannot be used for the requested job."""


class MissingColumnsError(DataError):
    """An input is missing required columns."""


class MissingDataError(DataError):
    """A dataset, or some of its date partitions, has not been published."""


class CorruptRecordError(DataError):
    """A manifest or another JSON record cannot be read."""


class ConcurrentWriteError(DataError):
    """Another job committed first, and continuing would overwrite its change."""


class LossyConversionError(DataError):
    """A converted dataset does not match its source when read back."""


class InvalidBatchError(DataError):
    """A daily raw batch failed validation."""


class EmptySnapshotError(DataError):
    """There are no feature rows on or before the cutoff."""


class SnapshotChangedError(DataError):
    """A snapshot's fingerprint no longer matches the one recorded at creation."""


class EmptySplit(DataError):
    """The training or validation split has no rows."""


class InvalidTarget(DataError):
    """A training target is null, infinite or negative."""


class UnknownModelError(DataError):
    """The alias, version or run was not found in the model registry."""
