"""Exceptions raised for expected failure conditions."""


class SubtallyError(Exception):
    """Base class for job failures that the user can fix."""


class MissingTableError(SubtallyError):
    """A required table does not exist."""


class MissingColumnsError(SubtallyError):
    """The input is missing columns declared in the table schema."""


class MalformedFileError(SubtallyError):
    """A bulk file does not match the expected format for its source."""


class RejectedDeliveriesError(SubtallyError):
    """Deliveries were rejected in strict mode."""


class AmbiguousRatesError(SubtallyError):
    """Raised in strict mode when a currency has rates on multiple dates in the same month."""


class RunStoppedError(SubtallyError):
    """A run received a stop request before the cleaned layer was rebuilt."""


class ConcurrentUpdateError(SubtallyError):
    """Another writer has committed to the store since this writer opened it."""


class NoSharedFolderError(SubtallyError):
    """A cluster session has no shared directory configured for intermediate results."""
