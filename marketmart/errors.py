"""Exceptions raised for invalid input or warehouse state."""


class WarehouseError(Exception):
    """Base class for errors that abort a job. The message describes what to fix."""


class MissingInputError(WarehouseError):
    """Required input files are missing."""


class MalformedRecordError(WarehouseError):
    """A CSV record has the wrong number of fields or a value that is invalid for its column."""


class ConstraintError(WarehouseError):
    """Rows violate a key or column constraint."""

    def __init__(self, layer: str, broken_constraints: dict[str, int]):
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in broken_constraints.items()
        )
        super().__init__(f"The {layer} layer breaks {details}")
        self.broken_constraints = broken_constraints


class EmptyCalendarError(WarehouseError):
    """No order has a purchase timestamp, so the date dimension has no start date."""


class IncompleteLayerError(WarehouseError):
    """A rebuild or merge is in progress or was interrupted, so tables may be inconsistent."""


class StaleStarError(WarehouseError):
    """Base tables have changed since the star layer was built."""
