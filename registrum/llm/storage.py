"""Files that tasks write to and read from the shared folder, whatever store holds it."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_file(folder: str, suffix: str) -> str:
    """A name no other attempt of the task uses, so that a repeated task never meets half a file."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def writer(uri: str):
    system, path = _open(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def write(uri: str, data: bytes | memoryview) -> None:
    with writer(uri) as out:
        out.write(data)


def replace(uri: str, data: bytes | memoryview) -> None:
    """Write a file that appears whole; repeated attempts of a task put the same bytes there."""
    system, path = _open(uri)
    draft = new_file(uri.rpartition("/")[0], ".part")
    write(draft, data)
    system.move(_open(draft)[1], path)


def reader(uri: str):
    system, path = _open(uri)
    return system.open_input_stream(path, compression=None)


def read(uri: str) -> bytes:
    with reader(uri) as source:
        return source.read()


def mapped(uri: str, dtype: np.dtype) -> np.ndarray:
    """A file as an array: memory-mapped on a mounted folder, read from any other store; none if it is missing."""
    system, path = _open(uri)
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    return np.frombuffer(read(uri), dtype=dtype)
