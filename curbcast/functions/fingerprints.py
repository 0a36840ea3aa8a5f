"""Fingerprints of table content and of the code that produces it."""

import hashlib
import inspect
from collections.abc import Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from types import ModuleType

from pyspark.sql import Column
from pyspark.sql.functions import expr

import curbcast


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Build an aggregate hash of a multiset of rows, independent of row order and file layout.

    Row hashes are summed, so each task emits only a few partial sums and duplicates do not cancel
    out as they would with XOR. ``xxhash64`` skips nulls, so null flags are also hashed to
    distinguish ``(1, null)`` from ``(null, 1)``. This detects accidental changes, not tampering.
    """
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in columns]
    hash_args = ", ".join(f"isnull({name}), {name}" for name in quoted_cols)
    # Summing the hash as four 16-bit chunks avoids overflow and is much faster than a decimal sum.
    chunks = (
        f"(shiftright(xxhash64({hash_args}), {shift}) & 65535)"
        for shift in (0, 16, 32, 48)
    )
    chunk_sums = ", ".join(f"string(sum({chunk}))" for chunk in chunks)
    return expr(f"sha2(concat_ws(':', string(count(*)), {chunk_sums}), 256)")


@cache
def code_fingerprint(*modules: ModuleType) -> str:
    """Hash the modules' source so that code changes invalidate their outputs."""
    source = "".join(inspect.getsource(module) for module in modules)
    return hashlib.sha256(source.encode()).hexdigest()


@cache
def code_revision() -> str:
    """Return the package version plus a hash of all its source, including uncommitted changes."""
    digest = hashlib.sha256(b"".join(_iter_source_files(resources.files(curbcast))))
    return f"{curbcast.__version__}+{digest.hexdigest()[:16]}"


def _iter_source_files(folder: Traversable) -> Iterator[bytes]:
    for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
        if entry.is_dir():
            yield from _iter_source_files(entry)
        elif entry.name.endswith(".py"):
            yield entry.read_bytes()
