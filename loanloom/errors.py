"""Exceptions raised by Loanloom."""


class LoanloomError(Exception):
    """Base class for all Loanloom exceptions."""


class ChangedFileError(LoanloomError):
    """A previously loaded line has changed, so the file can no longer be loaded incrementally."""


class HeaderError(LoanloomError):
    """A CSV header is invalid, or its column names are incompatible with the table."""


class MissingTableError(LoanloomError):
    """No stored table was found in the expected directory."""


class MissingSharedFolderError(LoanloomError):
    """The session runs on a cluster but has no directory configured that all executors can access."""


class OtherRequestError(LoanloomError):
    """An existing output was built from different arguments or input files than this request."""


class DuplicateBinEdgesError(LoanloomError):
    """Quantile bin edges are not unique."""


class ConvergenceError(LoanloomError):
    """An iterative algorithm has entered a cycle and cannot converge."""


class WriteError(LoanloomError):
    """An output could not be written. No partial output was published."""
