"""Exceptions raised for expected job failures."""


class PatronageError(Exception):
    """Base class for all library-specific exceptions."""


class ConfigurationError(PatronageError):
    """The Spark session is missing a setting required by the job."""


class InsufficientDataError(PatronageError):
    """The data is insufficient for the requested statistic or model."""


class DuplicateBinEdgeError(InsufficientDataError):
    """A metric has duplicate quantile edges, so its bins are undefined."""


class ArtifactError(PatronageError):
    """A stored model or table is missing, unreadable or invalid."""
