"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session (HDFS, object store, local)."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def find(self, pattern: str) -> list[tuple[str, str]]:
        """Return (subfolder name, entry name) for each match of the glob `*/<pattern>`."""
        paths = (entry.getPath() for entry in self._glob(f"*/{pattern}"))
        return [(path.getParent().getName(), path.getName()) for path in paths]

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child matches the glob `pattern`."""
        return len(self._glob(pattern)) > 0

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the absolute path and size of every file, including hidden files."""
        for entry in self._files.listStatus(self._location):
            path = entry.getPath().toString()
            if entry.isDirectory():
                yield from Folder(self._spark, path).files()
            else:
                yield path, entry.getLen()

    def write_file(
        self, name: str, header: bytes = b"", rest_from: str | None = None
    ) -> None:
        """Write `header` to a new file, then stream in the contents of `rest_from`, if given."""
        output_stream = self._files.create((self / name)._location, False)
        output_stream.write(header)
        if rest_from is None:
            output_stream.close()
        else:
            source = Folder(self._spark, rest_from)
            copy_and_close = getattr(
                self._spark._jvm, "org.apache.hadoop.io.IOUtils"
            ).copyBytes
            copy_and_close(
                source._files.open(source._location),
                output_stream,
                self._files.getConf(),
            )

    def any_entry(self) -> "Folder | None":
        """Return an arbitrary direct child, or None if the folder is empty or missing."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return self / entries[0].getPath().getName() if len(entries) else None

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._location)

    def make_temporary(self, name: str) -> "TemporaryFolder":
        """Create a new subfolder that is deleted on application exit."""
        return TemporaryFolder(self._spark, f"{self.path}/{name}")

    def rename_to(self, target: "Folder") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def _glob(self, pattern: str) -> Sequence:
        escaped_path = "".join(
            "\\" + char if char in "\\*?[]{}" else char for char in self.path
        )
        return (
            self._files.globStatus(
                Folder(self._spark, f"{escaped_path}/{pattern}")._location
            )
            or []
        )


class NewFolder(Folder):
    """A folder that this application is about to create. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)


class TemporaryFolder(NewFolder):
    """A folder created immediately and deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.create()
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
        self._files.cancelDeleteOnExit(self._location)
