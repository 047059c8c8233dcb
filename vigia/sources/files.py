"""Directory listings, renames and small JSON metadata files on any file system that Spark supports."""

import hashlib
import json
import uuid

from pyspark.sql import SparkSession

# Entry names generated by this process. Only these are ever deleted.
_OWN_NAMES: set[str] = set()


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._root).isFile()

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        entries = self._system.listStatus(self._child(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def fingerprint(self) -> str:
        """Return a hash that changes when any file in the directory tree is added, removed or rewritten."""
        files = self._system.listFiles(self._root, True)
        digest = 0
        while files.hasNext():
            file = files.next()
            signature = f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}"
            digest ^= int.from_bytes(hashlib.sha256(signature.encode()).digest()[:16])
        return f"{digest:032x}"

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it so that this process can later ``discard`` it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _OWN_NAMES.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry if this process generated its name with ``new_name``; otherwise do nothing."""
        if name in _OWN_NAMES:
            self._system.delete(self._child(name), True)
            _OWN_NAMES.remove(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The target must not already exist."""
        target = self._child(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._child(name), target
        ):
            raise OSError(f"Could not move {name} to {target.toString()}.")

    def read_json(self, name: str) -> dict:
        stream = self._system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)
