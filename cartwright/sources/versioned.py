"""Versioned Parquet tables with atomic commits, for safe read-modify-write updates."""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.types import StructType

from cartwright.sources import files
from cartwright.sources.folders import write_partitioned

IDS_PER_BLOCK = 1_000_000
MAX_PARTITIONS = 4096
MAX_FOLDERS_PER_PART = 16


def id_block(id_column: str) -> Column:
    """Return a partition key by ID range, so that changes to recent IDs affect few partitions."""
    return pmod(floor(col(id_column) / IDS_PER_BLOCK), lit(MAX_PARTITIONS))


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the ``VersionedTable`` at ``path``, for read-only consumers."""
    version = _read_latest_manifest(spark, path)
    if not version["number"]:
        raise FileNotFoundError(f"nothing has been committed to {path}")
    return _read_partitions(
        spark, path, version, StructType.fromJson(version["schema"])
    )


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the unreferenced directories left by earlier versions and failed commits.

    They can be deleted once no reader is using them.
    """
    version = _read_latest_manifest(spark, path)
    referenced = {folder for folders in version["parts"].values() for folder in folders}
    written = []
    for commit in files.list_names(spark, f"{path}/data"):
        if int(commit.partition("-")[0]) <= version["number"]:
            folder = f"data/{commit}"
            written += [
                f"{folder}/{part}"
                for part in files.list_names(spark, f"{path}/{folder}")
            ]
            if files.exists(spark, f"{path}/{folder}/_temporary"):
                written.append(f"{folder}/_temporary")
    return [f"{path}/{folder}" for folder in written if folder not in referenced]


class VersionedTable:
    """A partitioned table in which each commit writes only the changed partitions.

    A commit writes its files to a new directory and then publishes a JSON manifest listing the
    directories of every partition. Readers use the latest manifest, so an interrupted write
    leaves the previous version intact. The manifest also records input progress, so rows and
    progress are committed atomically. Old versions are retained. Only one writer at a time is
    supported.

    ``part`` is the partition expression. It must produce a number, a date or a plain word.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, part: Column
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part = part.cast("string")
        self._version = _read_latest_manifest(spark, path)
        self._drafts: list[str] = []

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._version["number"] > 0

    @property
    def progress(self):
        """The input progress recorded by the last commit, as a JSON value, or None."""
        return self._version["progress"]

    @property
    def parts(self) -> dict[str, list[str]]:
        """A mapping from each partition to its directories, one per commit that added to it."""
        return dict(self._version["parts"])

    def size_in_bytes(self, part: str) -> int:
        """Return the total size of a partition's files."""
        folders = self._version["parts"][part]
        return sum(
            files.size_in_bytes(self._spark, f"{self._path}/{name}") for name in folders
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        return _read_partitions(
            self._spark, self._path, self._version, self._schema, parts
        )

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` map to."""
        stored = self._version["parts"]
        if not stored:
            return []
        return [
            part
            for (part,) in rows.select(self._part).distinct().collect()
            if part in stored
        ]

    def commit(
        self, rows: DataFrame, replacing: Iterable[str] = (), progress=None
    ) -> None:
        """Atomically drop the partitions in ``replacing``, add ``rows`` and record ``progress``."""
        staging_dir = self.new_draft()
        write_partitioned(rows.withColumn("part", self._part), staging_dir, "part")
        self.publish(staging_dir, replacing, progress)

    def new_draft(self) -> str:
        """Return a new staging path where rows can be written and validated before publishing.

        The first partition column of the staged data must be ``part``.
        """
        staging_dir = (
            f"{self._path}/data/{self._version['number'] + 1:010d}-{uuid.uuid4().hex}"
        )
        self._drafts.append(staging_dir)
        return staging_dir

    def read_draft(self, staging_dir: str) -> DataFrame:
        """Read the rows in a staging directory."""
        return self._spark.read.schema(self._schema).parquet(
            staging_dir, recursiveFileLookup=True
        )

    def publish(
        self, staging_dir: str, replacing: Iterable[str] = (), progress=None
    ) -> None:
        """Commit the rows in a staging directory."""
        folder = staging_dir.removeprefix(f"{self._path}/")
        parts = self.parts
        for part in replacing:
            parts.pop(part, None)
        for name in files.list_names(self._spark, staging_dir):
            part = name.removeprefix("part=")
            parts[part] = [*parts.get(part, []), f"{folder}/{name}"]
        self._write_listing(parts, progress)

    def drop(self, parts: Iterable[str]) -> None:
        """Drop partitions from the table, preserving its recorded progress."""
        dropped = set(parts)
        if dropped:
            remaining = {
                part: dirs for part, dirs in self.parts.items() if part not in dropped
            }
            self._write_listing(remaining, self.progress)

    def discard_superseded(self) -> None:
        """Delete partitions staged by this instance that the current version does not reference."""
        referenced = {
            f"{self._path}/{name}"
            for folders in self.parts.values()
            for name in folders
        }
        for staging_dir in self._drafts:
            for name in files.list_names(self._spark, staging_dir):
                if f"{staging_dir}/{name}" not in referenced:
                    files.remove(self._spark, f"{staging_dir}/{name}")

    def record(self, progress) -> None:
        """Record ``progress`` in a metadata-only commit."""
        self._write_listing(self._version["parts"], progress)

    def replace(self, rows: DataFrame, progress=None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.commit(rows, self._version["parts"], progress)

    def upsert(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress=None,
    ) -> None:
        """Merge ``changes`` into the affected partitions.

        ``combine`` reduces existing and new rows to one per key. A key must always map to the
        same partition.
        """
        affected = self.parts_of(changes)
        self.commit(
            combine(self.read(affected).unionByName(changes)), affected, progress
        )

    def append(
        self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``changes`` for merge-on-read: readers apply ``combine`` to drop superseded rows.

        Intended for frequent small commits. A partition is compacted only once it reaches
        ``MAX_FOLDERS_PER_PART`` directories.
        """
        stored = self._version["parts"]
        to_compact = [
            part for part in stored if len(stored[part]) >= MAX_FOLDERS_PER_PART
        ]
        self.commit(combine(self.read(to_compact).unionByName(changes)), to_compact)

    def _write_listing(self, parts: dict[str, list[str]], progress) -> None:
        number = self._version["number"] + 1
        schema = self._schema.jsonValue()
        version = {
            "number": number,
            "progress": progress,
            "schema": schema,
            "parts": parts,
        }
        manifest_path = f"{self._path}/versions/{number:010d}.json"
        files.publish_text(self._spark, manifest_path, json.dumps(version))
        self._version = version


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    manifest_name = files.last_name(spark, f"{path}/versions", "*.json")
    if manifest_name is None:
        return {"number": 0, "progress": None, "parts": {}}
    return json.loads(files.read_text(spark, f"{path}/versions/{manifest_name}"))


def _read_partitions(
    spark: SparkSession,
    path: str,
    version: dict,
    schema: StructType,
    parts: Iterable[str] | None = None,
) -> DataFrame:
    stored = version["parts"]
    selected = stored if parts is None else parts
    folders = [
        f"{path}/{folder}" for part in selected for folder in stored.get(part, [])
    ]
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
