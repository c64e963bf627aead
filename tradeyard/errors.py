"""Exceptions raised by jobs for invalid requests and data quality failures."""


class InvalidRequest(ValueError):
    """The job arguments are invalid. Raised before anything is written."""


class DataQualityError(RuntimeError):
    """The data failed a quality check, such as a row count reconciliation."""
