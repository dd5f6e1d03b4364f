"""Files that tasks write to and read from shared storage, next to Spark's own tables."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; plain paths and ``file:`` are local."""
    path = re.sub("^file:/*", "/", uri)
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri)
