"""Files that tasks write and read directly, on any store pyarrow can open."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    if ":/" in path:
        if path.startswith("file:"):
            return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


@contextmanager
def new_file(folder: str, stem: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """A file of a name that no other attempt of the same task uses.

    A job reads only the names that its successful tasks return, so what a lost
    or repeated task wrote is never read.
    """
    store, where = opened(folder)
    store.create_dir(where, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    with store.open_output_stream(f"{where}/{name}", compression=None) as out:
        yield f"{folder.rstrip('/')}/{name}", out


def read_file(path: str) -> bytes:
    store, where = opened(path)
    with store.open_input_stream(where, compression=None) as source:
        return source.read()
