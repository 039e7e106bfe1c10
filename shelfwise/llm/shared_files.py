"""Binary files in shared storage, written and read by tasks through Arrow's file systems."""

from __future__ import annotations

import uuid

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``) or an absolute path."""
    return fs.FileSystem.from_uri(uri)


def write_whole(uri: str, data: bytes) -> None:
    """Write a file so that readers, and repeated attempts of a task, only ever see it whole."""
    store, path = located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(data)
    store.move(part, path)


def read_whole(uri: str) -> bytes:
    store, path = located(uri)
    with store.open_input_stream(path, compression=None) as source:
        return source.read()
