"""Table interfaces used by the jobs, shared by the Parquet and database backends."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame

# Each conflict means another writer committed, so few attempts are needed in practice.
WRITE_ATTEMPTS = 50

_Result = TypeVar("_Result")


class WriteConflict(RuntimeError):
    """A concurrent writer modified the table between a read and the write that depended on it."""


def retry_on_conflict(operation: Callable[[], _Result]) -> _Result:
    """Retry a read-modify-write operation on conflict, for up to ``WRITE_ATTEMPTS`` attempts."""
    for _ in range(WRITE_ATTEMPTS - 1):
        with suppress(WriteConflict):
            return operation()
    return operation()


class Table(Protocol):
    """A table that is written by full overwrite."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def read(self) -> DataFrame:
        """Return the stored rows with the declared schema."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite all rows atomically. On failure, the existing rows are preserved."""


class Ledger(Protocol):
    """An append-only table with monotonically increasing ids."""

    def create(self) -> None:
        """Create an empty ledger if it does not exist."""

    def read(self) -> DataFrame:
        """Return the stored rows with the declared schema."""

    def version(self) -> int:
        """Return a version number that changes whenever rows are appended."""

    def has(self, label: str | None) -> bool:
        """Return whether a batch with this label has been committed."""

    def load(self, rows: DataFrame) -> None:
        """Append fully populated rows, preserving their ids, which must exceed all stored ids."""

    def append(
        self,
        rows: DataFrame,
        now: datetime,
        order_by: Sequence[str] = (),
        label: str | None = None,
        if_version: int | None = None,
    ) -> DataFrame:
        """Append ``rows`` atomically and return them as stored.

        Missing columns use the table's defaults, and its audit timestamp defaults to ``now``. New
        ids are assigned in ``order_by`` order. A batch whose ``label`` is already committed is
        skipped, which makes replays idempotent. Raises ``WriteConflict`` if rows have been
        appended since ``if_version``.
        """
