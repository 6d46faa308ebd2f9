"""Stopping a job between its writes, the way a lost cluster would."""

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from playmart.sources.files import Location
from playmart.sources.tables import StoredTable


class Interruption(Exception):
    """A failure that is made up for the test."""


def run_with_injected_failure(job: Callable[[], object], after_writes: int) -> bool:
    """Run a job, but fail it once it has written that many tables and notes. Tells whether it failed."""
    writes = count(1)

    def failing(write: Callable[..., None]) -> Callable[..., None]:
        def write_then_fail(*arguments: object, **options: object) -> None:
            write(*arguments, **options)
            if next(writes) == after_writes:
                raise Interruption

        return write_then_fail

    with (
        patch.object(StoredTable, "_save", failing(StoredTable._save)),
        patch.object(Location, "write_note", failing(Location.write_note)),
    ):
        try:
            job()
        except Interruption:
            return True
        except StreamingQueryException as error:
            if Interruption.__name__ not in str(error):
                raise
            return True
    return False


def run_with_failures(job: Callable[[], object]) -> None:
    """Fail a job after its first write, its next run after the second, and so on until a run finishes."""
    failures = 0
    while run_with_injected_failure(job, after_writes=failures + 1):
        failures += 1
    assert failures
