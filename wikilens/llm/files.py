"""Binary files that tasks write to and read from the job's shared folder.

Paths are URIs of any file system pyarrow knows (``file:``, ``hdfs:``, ``s3:``
and so on). A file is written under a temporary name and renamed when whole,
so a lost or repeated task never leaves half a file under a final name.
"""

from __future__ import annotations

import mmap
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
from pyarrow import NativeFile, fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    if ":" not in uri.split("/", 1)[0]:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(uri)


class PendingFile:
    """A file being written under a temporary name; ``commit`` gives it its final name."""

    def __init__(self, uri: str):
        self.system, self.path = locate(uri)
        self.system.create_dir(self.path.rsplit("/", 1)[0], recursive=True)
        self.pending = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.stream = self.system.open_output_stream(self.pending, compression=None)

    def write(self, data: bytes) -> None:
        self.stream.write(data)

    def commit(self) -> None:
        self.stream.close()
        self.system.move(self.pending, self.path)


def write_file(uri: str, chunks: Iterable[bytes]) -> None:
    """Write one whole file."""
    out = PendingFile(uri)
    for chunk in chunks:
        out.write(chunk)
    out.commit()


def open_file(uri: str) -> NativeFile:
    """Open a file for random reads."""
    system, path = locate(uri)
    return system.open_input_file(path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The file's numbers as a memory-mapped array.

    A file on a mounted file system is mapped in place. Any other is first
    copied to a temporary file that has no name any more once it is mapped.
    """
    system, path = locate(uri)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as f:
            return _mapped(f, dtype)
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path, compression=None) as source:
        shutil.copyfileobj(source, copy, 8 << 20)
        copy.flush()
        return _mapped(copy, dtype)


def _mapped(f, dtype: str) -> np.ndarray:
    if not os.fstat(f.fileno()).st_size:
        return np.empty(0, dtype)
    return np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), dtype)
