"""Binary files that tasks write to, and read from, the cluster's shared folder."""

from __future__ import annotations

import uuid

import pyarrow.fs as fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (a local path, or any that Arrow knows, such
    as file, hdfs, s3, gs) and the path there."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A name in ``folder`` that no other task or attempt uses: its URI, file
    system and path. Readers take the names from a table that the finished
    tasks returned, so what a lost attempt left behind isn't read."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = filesystem(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, system, path
