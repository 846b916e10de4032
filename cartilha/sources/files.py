"""File utilities for any Hadoop-compatible file system. None of them delete data."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by any path or URI that Spark's readers accept."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{child}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    def absolute_uri(self) -> str:
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def data_files(self) -> Iterator["Location"]:
        """Recursively list the files at or under this location, skipping those Spark treats as hidden."""
        return (
            Location(self.spark, status.getPath().toString())
            for status in self._data_statuses()
        )

    def fingerprint(self) -> str:
        """Return a metadata hash that changes when any of the `data_files` is added, removed or rewritten."""
        digest = hashlib.sha256()
        for status in self._data_statuses():
            digest.update(
                f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}/".encode()
            )
        return digest.hexdigest()[:16]

    def set_modified(self, epoch_millis: int) -> None:
        fs, path = self._resolve()
        fs.setTimes(path, epoch_millis, -1)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def first_line(self) -> str | None:
        """Return the first line of a UTF-8 file, or None if empty. The extension determines the codec."""
        fs, path = self._resolve()
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(fs.getConf()).getCodec(path)
        with closing(fs.open(path)) as raw_stream:
            stream = (
                raw_stream if codec is None else codec.createInputStream(raw_stream)
            )
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            with closing(
                self._java("java.io.BufferedReader")(reader)
            ) as buffered_reader:
                return buffered_reader.readLine()

    def create(self, name: str, line: str) -> None:
        """Atomically create a single-line file in this directory."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        fs, path = temp_file._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(f"{line}\n".encode())
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raise FileExistsError if the target exists."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(target.uri)
        if not fs.rename(path, target_path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def _data_statuses(self) -> Iterator:
        """Iterate over the Hadoop FileStatus of each data file, listing each directory once."""
        fs, root = self._resolve()

        def walk(status) -> Iterator:
            if not status.isDirectory():
                yield status
                return
            children = {
                child.getPath().getName(): child
                for child in fs.listStatus(status.getPath())
            }
            for name in sorted(children):
                if not name.startswith(("_", ".")):
                    yield from walk(children[name])

        return walk(fs.getFileStatus(root))

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def skip_local_checksums(spark: SparkSession) -> None:
    """Disable Hadoop's local `.crc` checksum files, which would double the file count."""
    fs, _ = Location(spark, "file:///.")._resolve()
    fs.setWriteChecksum(False)
