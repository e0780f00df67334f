"""Exceptions raised when a job rejects its input, always before a report is overwritten."""

from collections.abc import Iterable, Mapping


class InputError(ValueError):
    """The input is invalid and cannot produce a reliable report."""


class MissingInputError(InputError):
    """An input table or folder does not exist."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.columns = tuple(columns)
        super().__init__(f"{table} lacks columns: {', '.join(self.columns)}")


class ColumnTypeMismatchError(InputError):
    """A table's column types are incompatible with its declared schema."""

    def __init__(self, table: str, mismatches: Mapping[str, str]):
        self.columns = tuple(mismatches)
        details = ", ".join(
            f"{name} ({mismatch})" for name, mismatch in mismatches.items()
        )
        super().__init__(f"{table} has mistyped columns: {details}")


class UnusableReferenceListError(InputError):
    """A required reference list has no usable rows for the publisher."""

    def __init__(self, publisher: str, list_names: Iterable[str]):
        self.lists = tuple(list_names)
        super().__init__(f"no usable row for {publisher} in: {', '.join(self.lists)}")


class CloseFailedError(RuntimeError):
    """Some publishers' reports failed. Successful reports are published and skipped on rerun."""

    def __init__(self, failures: Mapping[str, BaseException]):
        self.failures = dict(failures)
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
