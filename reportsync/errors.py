"""Exceptions that jobs raise before modifying any data."""


class InvalidRequest(ValueError):
    """A job argument is invalid, such as a blank label, an invalid date or an unknown category."""


class UnfinishedDelivery(InvalidRequest):
    """A batch cannot be withdrawn because an interrupted delivery may already have sent it."""


class InvalidConfiguration(ValueError):
    """The report specs, credentials or session configuration are not valid for the job."""


class SchemaMismatch(ValueError):
    """The columns of the incoming rows do not match the target table's schema."""
