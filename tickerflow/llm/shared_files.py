"""Raw files in the cluster's shared folder, written by tasks and mapped into memory by others."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_file(uri: str, parts: list[bytes]) -> None:
    """Write a file in one step: a task that runs twice leaves one whole file."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    store.move(draft, path)


def map_file(uri: str) -> np.ndarray:
    """The bytes of a file, mapped into memory (as a plain array, whose many small reads cost less).

    A file in a remote store is first copied to an unnamed local file, which goes when the
    mapping does.
    """
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, np.uint8, "r")) if os.path.getsize(path) else np.zeros(0, np.uint8)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.asarray(np.memmap(copy, np.uint8, "r")) if copy.tell() else np.zeros(0, np.uint8)
