"""Binary file I/O from within tasks, on storage shared by all executors."""

import re
from uuid import uuid4

import pyarrow.fs


def mounted_path(uri: str) -> str | None:
    """Return the local path of a ``file:`` URI, or None for any other URI."""
    return re.sub("^file:/+", "/", uri) if uri.startswith("file:") else None


def write_file(uri: str, content: bytes) -> None:
    """Write the file atomically, since multiple task attempts may write it concurrently."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def read_file(uri: str) -> bytes:
    """Read the entire file as bytes."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path := mounted_path(uri):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
