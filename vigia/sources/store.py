"""Output storage for Parquet tables, CSV exports and models, each a plain directory at a fixed path.

Writes go to a staging directory that is then renamed into place, so an interrupted job leaves the previous version
readable and a job can read the table it overwrites. The previous version is deleted if this process wrote it;
otherwise it is left in ``_staging``, which can be emptied when no job is running. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable
from typing import Self

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigia.session import new_work_dir
from vigia.sources.files import Folder

# Parquet and CSV readers skip names that start with an underscore.
_METADATA_FILE = "_facts.json"
_STAGING = "_staging"
_OUTGOING = "_outgoing"

# RFC 4180 quoting with whitespace preserved. Null is written as an empty field and the empty string as "".
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so each file is read by a single task.
ROWS_PER_EXPORT_FILE = 100_000


class Store:
    """A directory of named tables, exports and models. ``root`` defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark)
        self.folder = Folder(spark, self.root)
        self.written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def _facts(self, name: str) -> dict:
        """Read the metadata for ``name``, first rolling back any swap interrupted between its two renames."""
        if not self.folder.has(name) and self.folder.has(f"{_OUTGOING}/{name}"):
            self.folder.move(f"{_OUTGOING}/{name}", name)
        return (
            self.folder.read_json(f"{name}/{_METADATA_FILE}")
            if self.folder.has(f"{name}/{_METADATA_FILE}")
            else {}
        )

    def exists(self, name: str) -> bool:
        return bool(self._facts(name))

    def version(self, name: str) -> str | None:
        """Return the version ID of ``name``, unique per write. ``written`` tracks the versions this instance wrote."""
        return self._facts(name).get("version")

    def notes(self, name: str) -> dict:
        """Return the custom metadata saved with ``name``, or an empty dict before the first write."""
        return self._facts(name).get("notes", {})

    def schema(self, name: str) -> StructType:
        if metadata := self._facts(name):
            return StructType.fromJson(metadata["schema"])
        raise FileNotFoundError(f"Nothing has been stored in {self.path(name)}.")

    def retire(self, name: str) -> None:
        """Move ``name`` back to its staging path, and delete it if this process wrote it."""
        if staged := self.version(name):
            self.folder.move(name, staged)
            self.folder.discard(staged)

    def _replace(self, name: str, write_fn: Callable[[str], None], **metadata) -> None:
        staged = self.folder.new_name(f"{_STAGING}/write")
        backup = f"{_OUTGOING}/{name}"
        is_overwrite = self.exists(name)
        if not is_overwrite and self.folder.has(name):
            raise FileExistsError(
                f"{self.path(name)} holds something that was not stored by this library."
            )
        try:
            write_fn(self.path(staged))
        except Exception:
            self.folder.discard(staged)
            raise
        self.folder.write_json(
            f"{staged}/{_METADATA_FILE}", {"version": staged, **metadata}
        )
        if is_overwrite:
            self.retire(backup)
            self.folder.move(name, backup)
        self.folder.move(staged, name)
        self.written[name] = staged
        if is_overwrite:
            self.retire(backup)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def save(self, name: str, rows: DataFrame, **notes) -> DataFrame:
        """Create or replace a table, with ``notes`` as custom metadata, and read it back."""
        self._replace(
            name, rows.write.parquet, schema=rows.schema.jsonValue(), notes=notes
        )
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def report(self, name: str, metrics: DataFrame) -> DataFrame:
        """Save a job's metrics as a table under ``metricas``."""
        return self.save(f"metricas/{name}", metrics)

    def export(self, name: str, rows: DataFrame) -> None:
        """Create or replace a UTF-8 CSV export. Sort order is preserved across the part files."""
        writer = rows.write.options(
            **CSV_FORMAT, maxRecordsPerFile=ROWS_PER_EXPORT_FILE
        )
        self._replace(name, writer.csv, schema=rows.schema.jsonValue())

    def read_export(self, name: str) -> DataFrame:
        # With the default nullValue (the empty string), a quoted "" would also be read as null.
        reader = self.spark.read.options(
            **CSV_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(self.schema(name)).csv(self.path(name), mode="FAILFAST")

    def save_model(
        self, name: str, artifacts: dict[str, MLWritable | DataFrame | None], **notes
    ) -> None:
        """Save a model's ``artifacts`` in one directory, so that they are published atomically."""

        def write_artifacts(target_dir: str) -> None:
            for artifact_name, artifact in artifacts.items():
                if isinstance(artifact, DataFrame):
                    artifact.write.parquet(f"{target_dir}/{artifact_name}")
                elif artifact is not None:
                    artifact.save(f"{target_dir}/{artifact_name}")

        self._replace(name, write_artifacts, notes=notes)

    def save_notes(self, name: str, **notes) -> None:
        self.save_model(name, {}, **notes)
