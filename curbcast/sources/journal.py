"""Versioned JSON records in a directory: manifests, run records, alias updates and summaries."""

import json
from datetime import date

from curbcast.errors import ConcurrentWriteError, CorruptRecordError
from curbcast.sources.files import Location


def to_json(record: dict) -> str:
    """Serialize a record to strict JSON, with ISO 8601 dates and timestamps. NaN is rejected."""
    return json.dumps(record, indent=2, allow_nan=False, default=_to_isoformat) + "\n"


def read_json(file: Location) -> dict:
    """Read a JSON object from a small file."""
    try:
        record = json.loads(file.read_text())
    except json.JSONDecodeError as error:
        raise CorruptRecordError(f"{file} is not JSON") from error
    if not isinstance(record, dict):
        raise CorruptRecordError(f"{file} is not a JSON object")
    return record


def _to_isoformat(value: object) -> str:
    if not isinstance(value, date):
        raise TypeError(f"cannot write a {type(value).__name__} as JSON")
    return value.isoformat()


class Journal:
    """A directory of versioned records, where the latest is current and the rest are history.

    The journal is append-only, so the previous version stays current if a write fails.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._last_seen = 0

    def files(self) -> list[Location]:
        """List the record files, oldest first."""
        return [self.folder / name for name in self.folder.names()]

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        version = self._last_number()
        return read_json(self._file(version)) if version else None

    def append(self, record: dict) -> None:
        """Append a record as the next version."""
        self._file(self._last_number() + 1).write_text(to_json(record))

    def revise(self, record: dict) -> None:
        """Append with optimistic concurrency control, failing if the last seen version is stale."""
        try:
            self._file(self._last_seen + 1).write_text(to_json(record))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job changed {self.folder}; run again"
            ) from error
        self._last_seen += 1

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"

    def _last_number(self) -> int:
        """Find the latest version. Streams add a record per batch, so list once and then probe."""
        if not self._file(self._last_seen).exists():
            versions = (int(name.removesuffix(".json")) for name in self.folder.names())
            self._last_seen = max(versions, default=0)
        while self._file(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen
