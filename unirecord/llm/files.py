"""Files in folders that all executors share, on any file system that Arrow knows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow import fs as filesystems


def locate(path: str) -> tuple[filesystems.FileSystem, str]:
    """The file system and the path in it; a path without scheme is a local one."""
    if path.startswith("file:/"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return filesystems.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only when it is complete.

    A task that is tried again, or twice at once, writes the same bytes under the same name.
    """
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    waiting = f"{inner}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(waiting) as out:
        yield out
    system.move(waiting, inner)


def open_file(path: str) -> NativeFile:
    system, inner = locate(path)
    return system.open_input_file(inner)
