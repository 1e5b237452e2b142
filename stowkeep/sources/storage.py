"""Executor-side file access for any filesystem that Arrow supports: local, GCS, S3 or HDFS."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem

from stowkeep.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_URL = re.compile(
    r"(?s)(?:(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)"
)

# Arrow type names of object stores, which have no real directories.
_OBJECT_STORES = ("gcs", "s3", "abfs")


def split_url(url: str) -> tuple[str, str, str]:
    """Split a Hadoop-style URL (not percent-encoded) into scheme, host and path."""
    return _URL.fullmatch(url).groups("")


class Storage:
    """Reads and writes files by URL, caching one connection per filesystem."""

    def __init__(self) -> None:
        self._connect = cache(FileSystem.from_uri)

    def resolve(self, url: str) -> tuple[FileSystem, str]:
        """Resolve a URL to a filesystem and a path within it."""
        scheme, host, path = split_url(url)
        if scheme in ("", "file"):
            return LocalFileSystem(), path
        fs, root = self._connect(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
        return fs, root.rstrip("/") + path

    def size(self, url: str) -> int | None:
        """Return the file size in bytes, or None if there is no file at `url`."""
        fs, path = self._resolve_file(url)
        info = fs.get_file_info(path)
        return info.size if info.is_file else None

    def open(self, url: str) -> NativeFile:
        """Open a file for reading without decompression, even if it has a `.gz` extension."""
        fs, path = self._resolve_file(url)
        return fs.open_input_file(path)

    @contextmanager
    def create(self, url: str, drafts: str | None = None) -> Iterator[NativeFile]:
        """Write a file so that an error or a lost task leaves no partial file at `url`.

        Data is staged in a hidden temp file in `drafts`, which defaults to the target's directory.
        """
        fs, path = self._resolve_file(url)
        parent_dir = path.rpartition("/")[0]
        staging_dir = self.resolve(drafts)[1] if drafts else parent_dir
        temp_path = f"{staging_dir}/.{uuid4().hex}.draft"
        if fs.type_name not in _OBJECT_STORES:
            for directory in {parent_dir, staging_dir}:
                fs.create_dir(directory)
        try:
            with fs.open_output_stream(temp_path, compression=None) as file:
                yield file
            fs.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                fs.delete_file(temp_path)
            raise

    def _resolve_file(self, url: str) -> tuple[FileSystem, str]:
        """Resolve a URL, rejecting `..` path traversal. Object stores treat `..` as literal text."""
        fs, path = self.resolve(url)
        if fs.type_name not in _OBJECT_STORES and ".." in path.split("/"):
            raise PermissionError(f"{url} leads out of its folder")
        return fs, path
