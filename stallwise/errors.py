"""Exceptions caused by invalid input rather than by bugs in the code."""


class InputError(ValueError):
    """Base class for invalid input errors."""


class MissingInputError(InputError):
    """An export or one of its columns is missing."""


class UnparseableValueError(InputError):
    """A timestamp, number or amount cannot be parsed in strict mode."""


class MalformedRecordError(InputError):
    """A CSV record has the wrong number of fields or an unclosed quote in strict mode."""


class DuplicateOrderError(InputError):
    """An incremental batch contains an order that has already been ingested."""


class ColumnTypeMismatchError(InputError):
    """An undeclared column has a different type than it had in an earlier batch."""


class SeriesTooShortError(InputError):
    """A time series has too few dates to fit a trend."""


class IncompleteErasureError(InputError):
    """Rows were erased from the tables, but remain in ``folders`` written by other runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["To finish the erasure, remove these folders:", *folders])
        )
        self.folders = folders
