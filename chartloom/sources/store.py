"""Store job results as Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a job writes to new directories and then commits a small
JSON manifest listing the directories of every table. Uncommitted output from an interrupted job
is never read, and nothing is ever overwritten or deleted::

    <store>/_commits/00000002.json
    <store>/v00000001-3fa81c2e/<table>/part-*.parquet
    <store>/v00000002-90b7d411/<table>/part-*.parquet

A table is the union of its directories. A store supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.sources.files import Folder


class Snapshot:
    """The tables, artifact directories and properties of a store at a given version."""

    def __init__(self, spark: SparkSession, path: str, state: dict):
        self.spark = spark
        self.path = path
        self._state = state

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def properties(self) -> dict:
        """Metadata committed with the data, such as the last batch applied."""
        return self._state["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"] or name in self._state["folders"]

    def folder(self, name: str) -> str:
        """Return the path of a non-table artifact, such as CSV files or a model."""
        return f"{self.path}/{self._state['folders'][name]}"

    def read(
        self, name: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table; if missing, return an empty one with ``fallback_schema``, or raise."""
        if name not in self:
            if fallback_schema is None:
                raise KeyError(f"{self.path} has no table {name}")
            return self.spark.createDataFrame([], fallback_schema).limit(0)
        metadata = self._state["tables"][name]
        return self._scan(metadata, metadata["parts"])

    def _scan(self, metadata: dict, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))


class Transaction(Snapshot):
    """Uncommitted changes. Each write runs eagerly and returns a DataFrame over the new files."""

    def _new_part(self, name: str) -> str:
        return f"v{self.version:08d}-{uuid.uuid4().hex[:8]}/{name}"

    def new_folder(self, name: str) -> str:
        """Allocate a new path that replaces the artifact directory ``name`` on commit."""
        self._state["folders"][name] = self._new_part(name)
        return self.folder(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the entire table."""
        self._state["tables"].pop(name, None)
        return self.append(name, df)

    def append(
        self, name: str, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to the table, sorted within partitions by ``sort_by`` if provided."""
        new_metadata = {"schema": df.schema.jsonValue(), "parts": []}
        metadata = self._state["tables"].setdefault(name, new_metadata)
        stored_schema = StructType.fromJson(metadata["schema"]).simpleString()
        if stored_schema != df.schema.simpleString():
            raise ValueError(f"{name} is stored as {stored_schema}")
        part = self._new_part(name)
        output_df = df.sortWithinPartitions(*sort_by) if sort_by else df
        output_df.write.parquet(f"{self.path}/{part}")
        metadata["parts"].append(part)
        return self._scan(metadata, [part])


class Store(Snapshot):
    """The latest committed version of the store at ``path``; empty if it has no commits."""

    def __init__(self, spark: SparkSession, path: str):
        path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{path}/_commits")
        manifests = [name for name in self._commits.names() if name.endswith(".json")]
        state = {"version": 0, "tables": {}, "folders": {}, "properties": {}}
        if manifests:
            state = json.loads(self._commits.read_text(manifests[-1]))
        super().__init__(spark, path, state)

    @contextmanager
    def transaction(self, **properties) -> Iterator[Transaction]:
        """Commit the block's writes and ``properties`` on exit; commit nothing if it raises."""
        state = copy.deepcopy(self._state)
        state["version"] += 1
        state["properties"].update(properties)
        yield Transaction(self.spark, self.path, state)
        self._commits.publish_text(f"{state['version']:08d}.json", json.dumps(state))
        self._state = state

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return a DataFrame over the new files."""
        with self.transaction() as txn:
            return txn.replace(name, df)

    def record(self, **properties) -> None:
        """Set properties in their own transaction."""
        with self.transaction() as txn:
            txn.properties.update(properties)

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes, for retention cleanup."""
        parts = [
            part
            for metadata in self._state["tables"].values()
            for part in metadata["parts"]
        ]
        referenced_dirs = {
            part.split("/")[0] for part in (*parts, *self._state["folders"].values())
        }
        names = Folder(self.spark, self.path).names()
        version_dirs = (
            name for name in names if name[0] == "v" and name[1:9].isdigit()
        )
        return [
            f"{self.path}/{name}"
            for name in version_dirs
            if name not in referenced_dirs
        ]
