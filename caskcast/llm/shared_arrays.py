"""Sorted numpy arrays in a shared folder, written by tasks and memory-mapped by others."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated or lost task does no harm."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(part, f"{root}/{name}")


def map_array(folder: str, name: str, kind: type) -> np.ndarray:
    """Map an array.  A file of a remote store is first copied to an unnamed local one."""
    store, root = fs.FileSystem.from_uri(folder)
    size = store.get_file_info(f"{root}/{name}").size
    if not size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", kind, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{root}/{name}") as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r")
