"""Track the fact table's allocated ids and the status of its appends."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import functions as F

from playmart.sources.files import Location
from playmart.sources.tables import StoredTable


@dataclass(frozen=True)
class Append:
    """The latest part of a named append, with reserved ids `offset + 1` through `offset + count`."""

    part: int
    offset: int
    count: int
    done: bool = False


class Ledger:
    """A single metadata file, so updates are atomic. It is in the table directory, so a full reload clears it."""

    def __init__(self, table: StoredTable):
        self._table = table
        self._note = Location(table.spark, table.path, "_ledger")
        state = self._note.read_note()
        self._last_id = state.get("last_id")
        self.appends = {
            name: Append(**fields) for name, fields in state.get("appends", {}).items()
        }

    def is_done(self, name: str, part: int = 0) -> bool:
        latest = self.appends.get(name)
        return latest is not None and (
            latest.part > part or (latest.part == part and latest.done)
        )

    def require_finished(self, job: str) -> None:
        if unfinished := [
            name for name, append in self.appends.items() if not append.done
        ]:
            raise ValueError(
                f"Finish the interrupted append before {job}: {', '.join(unfinished)}"
            )

    def reserve(self, count: int) -> int:
        """Reserve `count` unused ids and return their offset (the first reserved id minus one)."""
        offset = self._advance(count)
        self._save()
        return offset

    def begin(self, name: str, part: int, count: int) -> Append:
        """Reserve ids for an append and record it as in progress."""
        self.appends[name] = Append(part, self._advance(count), count)
        self._save()
        return self.appends[name]

    def finish(self, name: str) -> None:
        self.appends[name] = replace(self.appends[name], done=True)
        self._save()

    def _advance(self, count: int) -> int:
        if self._last_id is None:
            self._last_id = (
                self._table.read_or_empty().agg(F.max("songplay_id")).first()[0] or 0
            )
        self._last_id += count
        return self._last_id - count

    def _save(self) -> None:
        appends = {name: asdict(append) for name, append in self.appends.items()}
        self._note.write_note(last_id=self._last_id, appends=appends)
