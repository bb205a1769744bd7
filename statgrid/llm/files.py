"""Binary files in the shared folder, whatever store holds it."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file with a name of its own, so that a repeated task never writes over another's.

    Only files that a finished task has reported count; what a lost task left
    is never read.
    """
    system, inside = located(folder)
    system.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{inside}/{name}")


def open_for_ranges(path: str) -> pa.NativeFile:
    """A file whose ``read_at(size, offset)`` reads only that range."""
    system, inside = located(path)
    return system.open_input_file(inside)
