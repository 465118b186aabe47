"""Input validation errors for load jobs. All are raised before any data is written."""


class LoadError(Exception):
    """Base class for load failures. ``status`` is the code shown in run reports."""

    status = "failed"


class InputNotFoundError(LoadError):
    """No log file matches the input path or file name pattern."""

    status = "no_input"


class InvalidInputError(LoadError):
    """The input contains invalid data that the run is not configured to tolerate."""

    status = "bad_input"


class InvalidFieldListError(LoadError):
    """The field list is empty or invalid, or references a missing or ambiguous column."""

    status = "bad_list"


class DuplicateColumnError(LoadError):
    """Two columns would have the same name, ignoring case, which ORC cannot store."""

    status = "name_clash"


class LimitExceededError(LoadError):
    """Planning metadata, such as the distinct paths in a log, exceeds its size limit."""

    status = "limit_exceeded"
