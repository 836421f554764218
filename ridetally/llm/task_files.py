"""Access shared storage from inside a task, where Spark's readers and writers are unavailable."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a `folders.qualify_path` URI to a filesystem and path. Supports mounts, HDFS and object stores."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
