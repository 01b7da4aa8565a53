"""Named CSV and JSON exports.

Each export has a fixed folder containing only its current files, so any tool can read it. New files
are written to a staging folder and swapped in once complete, so a failed query leaves the export
unchanged. Previous versions are archived under `_earlier`.
"""

from __future__ import annotations

import hashlib
import itertools
import threading
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandtally.storage.files import Folder

_FORMAT_OPTIONS = {
    # Standard CSV: quotes are doubled, whitespace is kept, and null and "" become an empty field.
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    },
    "json": {"ignoreNullFields": False, "mode": "FAILFAST"},
}
_MAX_NAME_LENGTH = 200
_SWAP_LOCK = threading.Lock()


def to_folder_name(name: str) -> str:
    """Encode an export name as a single non-hidden path segment, preventing path traversal."""
    if not name:
        raise ValueError("an export needs a name")
    encoded = quote(name, safe=" ")
    if encoded[0] in "._":
        encoded = f"%{ord(encoded[0]):X}{encoded[1:]}"
    if len(encoded) > _MAX_NAME_LENGTH:
        encoded = f"{encoded[:_MAX_NAME_LENGTH]}-{hashlib.sha256(name.encode()).hexdigest()[:32]}"
    return encoded


@dataclass(frozen=True)
class WrittenExport:
    """The files of one version of an export.

    They stay in `folder` until the export is overwritten, then move to `later_folder`.
    """

    spark: SparkSession
    folder: str
    later_folder: str
    file_format: str
    schema: StructType

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the files using `schema`, defaulting to the schema they were written with."""
        reader = self.spark.read.format(self.file_format).schema(schema or self.schema)
        is_superseded = Folder(self.spark, self.later_folder).exists()
        folder = self.later_folder if is_superseded else self.folder
        return reader.options(**_FORMAT_OPTIONS[self.file_format]).load(folder)


class Exports:
    """A folder of exports. Each is a set of part files that executors write in parallel."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def write(
        self, name: str, rows: DataFrame, file_format: str = "csv"
    ) -> WrittenExport:
        """Publish `rows`, preserving column order and replacing any export with the same name."""
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"unknown format {file_format!r}; choose from {list(_FORMAT_OPTIONS)}"
            )
        # Quote single-column output, or an empty field becomes a blank line that CSV readers skip.
        options = _FORMAT_OPTIONS[file_format] | {"quoteAll": len(rows.columns) == 1}
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        current_dir = to_folder_name(name)
        rows.write.format(file_format).options(**options).save(
            f"{self.path}/{staging_dir}"
        )

        with _SWAP_LOCK:
            versions = itertools.count(
                int(max(self._folder.names(_previous_version_folder(name)), default=0))
                + 1
            )
            archive_dirs = (
                f"{_previous_version_folder(name)}/{version:012d}"
                for version in versions
            )
            if self._folder.exists(current_dir):
                self._swap(current_dir, staging_dir, keep_as=next(archive_dirs))
            else:
                self._folder.rename(staging_dir, current_dir)
        folders = f"{self.path}/{current_dir}", f"{self.path}/{next(archive_dirs)}"
        return WrittenExport(self.spark, *folders, file_format, rows.schema)

    def current_folder(self, name: str) -> str | None:
        """Return an export's fixed folder, or None if it has never been written."""
        folder = to_folder_name(name)
        return f"{self.path}/{folder}" if self._folder.exists(folder) else None

    def superseded_folders(self, name: str) -> list[str]:
        """Return the folders of an export's previous versions, oldest first."""
        return [
            f"{self.path}/{_previous_version_folder(name)}/{version}"
            for version in self._folder.names(_previous_version_folder(name))
        ]

    def _swap(self, current_dir: str, staging_dir: str, keep_as: str) -> None:
        self._folder.rename(current_dir, keep_as)
        try:
            self._folder.rename(staging_dir, current_dir)
        except Exception:
            self._folder.rename(keep_as, current_dir)
            raise


def _previous_version_folder(name: str) -> str:
    return f"_earlier/{to_folder_name(name)}"
