"""File operations on any Hadoop-compatible file system that Spark is configured for."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20

# Paths generated and owned by this run. The library never deletes anything outside them.
_own_folders: set[str] = set()


class Storage:
    """Wraps the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)
        self._scheme = self._fs.getUri().getScheme()
        if self._scheme == "file":
            # Use the raw file system to avoid writing checksum files next to published files.
            self._fs = self._hadoop.fs.FileSystem.getLocal(self._settings).getRaw()

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, so that executors resolve it consistently."""
        return self._fs.makeQualified(self._path(path)).toString()

    def parent(self, path: str) -> str:
        """Return the parent directory of ``path``."""
        return self._path(self.absolute(path)).getParent().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def total_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a small file if it doesn't exist, and return whether it was created.

        Only one concurrent writer succeeds, provided hard links work or rename never overwrites.
        """
        temp_path = self.new_path(self.parent(path), "_draft-")
        try:
            self.write_text(temp_path, text)
            src, dst = self._path(temp_path), self._path(path)
            if self._scheme == "file":
                # Linking fails if the path exists or the mount doesn't support hard links.
                with suppress(OSError):
                    os.link(*(self._fs.pathToFile(p).getPath() for p in (src, dst)))
                    return True
            return not self.exists(path) and self._fs.rename(src, dst)
        finally:
            self.remove_own(temp_path)

    def concatenate(self, paths: Sequence[str]) -> str:
        """Concatenate files from one directory and return the output path. Inputs may be consumed.

        HDFS relinks the blocks. On other file systems the driver copies through a fixed buffer.
        """
        non_empty_paths = [path for path in paths if self.size(path) > 0]
        if len(non_empty_paths) < 2:
            return (non_empty_paths or paths)[0]
        if self._scheme == "hdfs":
            sources = self._array(
                self._path_class, [self._path(p) for p in non_empty_paths[1:]]
            )
            self._fs.concat(self._path(non_empty_paths[0]), sources)
            return non_empty_paths[0]
        output_path = f"{non_empty_paths[0]}.joined"
        with closing(self._fs.create(self._path(output_path), False)) as output:
            for path in non_empty_paths:
                with closing(self._fs.open(self._path(path))) as stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        stream, output, _COPY_BUFFER_BYTES
                    )
        return output_path

    def publish(self, source: str, target: str) -> None:
        """Move the file ``source`` to ``target``, overwriting it atomically where supported."""
        src, dst = self._path(source), self._path(target)
        if self._scheme == "file":
            os.replace(*(self._fs.pathToFile(p).getPath() for p in (src, dst)))
        elif not self.exists(target):
            if not self._fs.rename(src, dst):
                raise OSError(f"could not publish {target}")
        elif self.is_folder(target):
            raise IsADirectoryError(target)
        else:
            rename_enum = self._hadoop.fs.Options.Rename
            context = self._hadoop.fs.FileContext.getFileContext(
                self._fs.getUri(), self._settings
            )
            context.rename(src, dst, self._array(rename_enum, [rename_enum.OVERWRITE]))

    def new_path(self, parent: str, prefix: str) -> str:
        """Return a unique path in ``parent`` and register it as owned by this run."""
        path = f"{self.absolute(parent).rstrip('/')}/{prefix}{uuid.uuid4().hex[-16:]}"
        _own_folders.add(path)
        return path

    def is_own(self, path: str) -> bool:
        """Return whether ``path`` or its direct parent came from ``new_path`` in this run."""
        path = self.absolute(path)
        return path in _own_folders or posixpath.dirname(path) in _own_folders

    def remove_own(self, path: str) -> bool:
        """Recursively delete ``path`` if this run owns it, and return whether it was owned."""
        if is_owned := self.is_own(path):
            self._fs.delete(self._path(path), True)
            _own_folders.discard(self.absolute(path))
        return is_owned

    @contextmanager
    def staging_folder(self, parent: str, prefix: str = "_staging-") -> Iterator[str]:
        """Yield a new staging directory in ``parent``, hidden by default and deleted on exit."""
        staging_dir = self.new_path(parent, prefix)
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self.remove_own(staging_dir)

    def _path(self, path: str) -> JavaObject:
        """Build a Hadoop Path without treating a colon in a relative path as a scheme separator."""
        return self._path_class(
            f"./{path}" if re.match(r"[^/:]*:(?!/)", path) else path
        )

    def _array(self, java_class: object, values: Sequence[JavaObject]) -> JavaObject:
        array = self._gateway.new_array(java_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array
