"""Opening files of the cluster's storage from inside a task."""

from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Hadoop writes it: local, HDFS, S3, GCS or Azure."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
