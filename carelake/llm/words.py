"""Splitting whole texts into words, fast enough for every document of a corpus.

Texts are handled as UTF-8 bytes: every byte of a non-ASCII character is 0x80 or
more, so a table of 256 bytes decides exactly which characters make a word.
"""

from __future__ import annotations

import ctypes
import gc
import re
from collections.abc import Iterator

import pyarrow as pa

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
LOWERED = bytes.maketrans(UPPER, LOWER)
_NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_ALPHANUMERIC = bytes.maketrans(UPPER + _NOT_ALPHANUMERIC, LOWER + b" " * len(_NOT_ALPHANUMERIC))


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode().translate(LOWERED).split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_ALPHANUMERIC).split()


# One word of ``plain_words``, in a text as it is written.
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def in_slices(batches: Iterator, rows: int = 500) -> Iterator:
    """The rows of Arrow arrays or record batches in smaller ones, so that a worker holds the results of a few texts at a time."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, max(len(batch), 1), rows))


_KEPT: dict = {}


def release_freed_memory() -> None:
    """Give memory that Arrow and Python have freed back to the system, where the C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def then_released(results: Iterator) -> Iterator:
    """``results``, after which the memory that they took goes back to the system, as the worker may then be idle."""
    yield from results
    release_freed_memory()


def kept(make, *arguments):
    """``make(*arguments)``, made once in a worker process, which runs many tasks and so keeps its caches filled.

    What one operator made is let go when the worker runs another. The memory goes back to the
    system, as the executor and its other workers need it too.
    """
    if any(other.__module__ != make.__module__ for other, _ in _KEPT):
        _KEPT.clear()
        gc.collect()  # encoders refer to themselves through their caches
        release_freed_memory()
    if (make, arguments) not in _KEPT:
        _KEPT[make, arguments] = make(*arguments)
    return _KEPT[make, arguments]


class Memo(dict):
    """A dictionary that fills itself from a function and forgets what was not used lately.

    Natural text repeats its words, so most lookups are plain dictionary reads. At
    ``limit`` entries a new generation begins; an entry of the last one is taken over
    when it is used again. At most two generations are held and long keys are not
    kept, so that the memory of a long-lived worker stays constant.
    """

    LONGEST_KEY = 100

    def __init__(self, make, limit: int = 200_000):
        super().__init__()
        self.make, self.limit, self.last = make, limit, {}

    def __missing__(self, key):
        value = self.last.get(key)
        if value is None:
            value = self.make(key)
        if len(key) > self.LONGEST_KEY:
            return value
        if len(self) >= self.limit:
            self.last = self.copy()
            self.clear()
        self[key] = value
        return value
