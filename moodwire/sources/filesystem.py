"""File operations on Spark's configured file system: local, HDFS or object store."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any, Self

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class HadoopPath:
    """Wrapper around a Hadoop `Path` and its `FileSystem`.

    An instance can only delete its path if it called `claim` before the path existed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = self._class("fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_claimed = False
        self.scheme = self._fs.getUri().getScheme()
        if self.scheme == "file":
            # Use the raw file system to avoid writing checksum files next to exports.
            self._fs = self._fs.getRawFileSystem()

    def __truediv__(self, name: str) -> "HadoopPath":
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def mounted_path(self) -> str:
        """Return the absolute path without its scheme, which is the OS path for a `file:` URI."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def shares_file_system(self, other: "HadoopPath") -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list["HadoopPath"]:
        """Return the paths in this directory that match `pattern`, sorted by name."""
        return [self._of(status) for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> "HadoopPath | None":
        """Return the matching path whose name sorts last, or None if nothing matches."""
        matches = self._matches(pattern)
        return self._of(matches[-1]) if matches else None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def claim(self) -> Self:
        """Take ownership of this path so it can be deleted later. It must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        self._is_claimed = True
        return self

    def remove(self, at_exit: bool = False) -> None:
        """Delete a claimed path, either immediately or on application exit."""
        if not self._is_claimed:
            raise PermissionError(f"{self.path} was not made by this run")
        if at_exit:
            self._fs.deleteOnExit(self._path)
        else:
            self._fs.delete(self._path, True)

    @contextmanager
    def staged(self) -> Iterator[Self]:
        """Claim this path as a staging location and delete it when the context exits."""
        self.claim()
        try:
            yield self
        finally:
            self.remove()

    @contextmanager
    def replacement(self) -> Iterator["HadoopPath"]:
        """Yield a hidden temporary sibling path that replaces this file on success."""
        hidden_path = self._class("fs.Path")(
            self._path.getParent(), f".{uuid.uuid4().hex}.tmp"
        )
        with HadoopPath(self.spark, hidden_path.toString()).staged() as temp_file:
            yield temp_file
            temp_file.move_over(self)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically, so readers never see partial content."""
        with self.replacement() as temp_file, closing(
            self._fs.create(temp_file._path, False)
        ) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def fill_from(self, sources: Sequence["HadoopPath"]) -> None:
        """Create this file by concatenating `sources`, which can be on any file system."""
        with closing(self._fs.create(self._path, False)) as out_stream:
            for source in sources:
                with closing(source._fs.open(source._path)) as in_stream:
                    self._class("io.IOUtils").copyBytes(
                        in_stream, out_stream, _COPY_BUFFER_BYTES
                    )

    def absorb(self, siblings: Sequence["HadoopPath"]) -> None:
        """Move the blocks of non-empty sibling files to the end of this file using HDFS concat."""
        if siblings:
            self._fs.concat(
                self._path, self._array("fs.Path", [file._path for file in siblings])
            )

    def move_over(self, target: "HadoopPath") -> None:
        """Rename this file to `target`, overwriting any existing file, atomically if possible."""
        if self._fs.isDirectory(target._path):
            raise IsADirectoryError(target.path)
        self._fs.mkdirs(target._path.getParent())
        if self.scheme != "file":
            get_file_context = self._class("fs.FileContext").getFileContext
            options = self._array(
                "fs.Options$Rename", [self._class("fs.Options$Rename").OVERWRITE]
            )
            context = get_file_context(self._fs.getUri(), self._fs.getConf())
            context.rename(self._path, target._path, options)
        elif not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._fs.globStatus(self._class("fs.Path")(self._path, pattern)) or []

    def _of(self, status: Any) -> "HadoopPath":
        return HadoopPath(self.spark, status.getPath().toString())

    def _class(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def _array(self, class_name: str, values: Sequence[Any]) -> Any:
        array = self.spark.sparkContext._gateway.new_array(
            self._class(class_name), len(values)
        )
        for index, value in enumerate(values):
            array[index] = value
        return array
