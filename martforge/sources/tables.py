"""File-based tables with atomic commits, using the write-audit-publish pattern.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot replace a
table that the same job reads. Instead, every write goes to a new load folder and is committed
by creating a small pointer file that lists the folders in that table version::

    <location>/data/load=<id>/...           immutable data files written by Spark
    <location>/published/0000000003.json    current folders, schema and commit metadata (notes)

Any catalog views registered for the table are refreshed after every write.
Jobs store their progress in ``notes``, so data and progress are committed atomically.
This module never deletes data; ``Table.retired_folders`` lists what a retention policy may expire.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martforge.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    SchemaMismatchError,
    TableNotFoundError,
)
from martforge.functions.text import quoted
from martforge.sources import files
from martforge.sources.catalog import (
    NULL_FOLDER_VALUE,
    create_view,
    build_folders_query,
)

Audit = Callable[[DataFrame], None]
Partition = Sequence


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str = "parquet"
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class _Pointer:
    version: int = 0
    schema: dict = field(default_factory=dict)
    file_format: dict = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)

    @property
    def layout(self) -> tuple[str, ...]:
        return self.file_format["name"], *self.partition_by

    @property
    def column_types(self) -> dict[str, str]:
        return {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(self.schema)
        }


@dataclass(frozen=True)
class Table:
    """A versioned table that supports a single writer and concurrent readers.

    Readers need only the location. For writers, ``partition_by`` lists integer, boolean or date
    columns, and ``sort_by`` orders the rows in each file. With ``rebalance``, rows are shuffled
    by partition before the write, so that a small partition gets one file and a large one is
    split across tasks; disable it when there are too few partitions to justify the shuffle.

    ``views`` maps persistent view names to their select lists, such as ``*``. They are stored in
    the table metadata, so later writers refresh them without having to declare them.
    """

    spark: SparkSession
    location: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    file_format: FileFormat = field(default_factory=FileFormat)
    views: Mapping[str, str] = field(default_factory=dict)
    _pinned_at: _Pointer | None = field(default=None, repr=False)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Table":
        """Open an existing table for writing, using its stored format and partitioning."""
        pointer = cls(spark, location)._published()
        file_format = FileFormat(**pointer.file_format)
        return cls(spark, location, pointer.partition_by, file_format=file_format)

    def pinned(self) -> "Table":
        """Return a copy pinned to the current version. Its writes fail if a newer one exists."""
        return dataclasses.replace(self, _pinned_at=self._published())

    def exists(self) -> bool:
        return self._pointer().version > 0

    @property
    def notes(self) -> dict:
        """The commit metadata recorded by writers; empty before the first write."""
        return self._pointer().notes

    def folders(self) -> list[str]:
        """Return the data folder paths of the current version."""
        return [self._path(folder) for folder in self._published().folders]

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._scan(self._published())

    def replace(
        self, df: DataFrame, notes: Mapping | None = None, audit: Audit | None = None
    ) -> "Table":
        """Overwrite all rows and notes. ``audit`` gets the staged data and may raise to abort."""
        self._publish(df, self._pointer(), [], dict(notes or {}), audit)
        return self

    def append(self, df: DataFrame, notes: Mapping | None = None) -> "Table":
        """Append rows and merge ``notes`` into the metadata, creating the table if needed."""
        return self.replace_partitions(df, [], notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        notes: Mapping | None = None,
        audit: Audit | None = None,
    ) -> "Table":
        """Atomically drop the given partitions and append ``df``. Other files are untouched."""
        current = self._pointer()
        if current.version and current.layout != (
            self.file_format.name,
            *self.partition_by,
        ):
            raise ConfigurationError(
                f"{self.location} has format and partitions {current.layout}"
            )
        retained_folders = self._folders_outside(current, partitions)
        if retained_folders and dict(df.dtypes) != current.column_types:
            raise SchemaMismatchError(
                f"{self.location} has the columns {current.column_types}"
            )
        self._publish(
            df, current, retained_folders, {**current.notes, **(notes or {})}, audit
        )
        return self

    def refresh_views(self) -> None:
        """Refresh the catalog views, committing any new or changed view definitions."""
        current = self._published()
        if (views := {**current.views, **self.views}) == current.views:
            self._point_views(current)
        else:
            self._commit(
                dataclasses.replace(current, version=current.version + 1, views=views)
            )

    def retired_folders(self) -> list[str]:
        """Return superseded or orphaned folders, excluding any write in progress."""
        pointer, retired = self._published(), []
        active_loads = {folder.partition("/")[0] for folder in pointer.folders}
        for load in self._list("load=*"):
            if load in active_loads and load not in pointer.folders:
                retired += set(self._partition_folders(pointer, load)) - set(
                    pointer.folders
                )
            elif (
                load not in active_loads
                and _parse_load_version(load) <= pointer.version
            ):
                retired.append(load)
        return sorted(map(self._path, retired))

    def _publish(
        self,
        df: DataFrame,
        current: _Pointer,
        retained_folders: list[str],
        notes: dict,
        audit: Audit | None,
    ) -> None:
        version = current.version + 1
        load = f"load={version}_{uuid.uuid4().hex[:12]}"
        pointer = _Pointer(
            version=version,
            schema=df.schema.jsonValue(),
            file_format=asdict(self.file_format),
            partition_by=list(self.partition_by),
            folders=[*retained_folders, load],
            notes=notes,
            views={**current.views, **self.views},
        )
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.partitionBy(*self.partition_by).save(self._path(load))
        if audit:
            audit(self._scan(pointer))
        self._commit(pointer)

    def _commit(self, pointer: _Pointer) -> None:
        version = pointer.version
        pointer_path = files.numbered_path(f"{self.location}/published", version)
        if not files.create_text(self.spark, pointer_path, json.dumps(asdict(pointer))):
            raise ConcurrentWriteError(
                f"version {version} of {self.location} is already published"
            )
        self._point_views(pointer)

    def _point_views(self, pointer: _Pointer) -> None:
        if not pointer.views:
            return
        data_dir = files.make_folder(self.spark, f"{self.location}/data")
        partitions_by_load = {}
        for load, _, partition in (folder.partition("/") for folder in pointer.folders):
            # An empty partitioned load has no files from which Spark could infer a schema.
            if partition or self._partition_folders(pointer, load):
                partitions_by_load.setdefault(f"{data_dir}/{load}", []).extend(
                    [partition] if partition else []
                )
        schema = StructType.fromJson(pointer.schema)
        file_format = pointer.file_format["name"]
        query = build_folders_query(
            schema, file_format, pointer.partition_by, partitions_by_load
        )
        for name, select_list in pointer.views.items():
            create_view(self.spark, name, f"SELECT {select_list} FROM ({query})")

    def _scan(self, pointer: _Pointer) -> DataFrame:
        schema = StructType.fromJson(pointer.schema)
        file_format = FileFormat(**pointer.file_format)
        reader = self.spark.read.format(file_format.name).schema(schema)
        reader = reader.options(**file_format.read_options)
        if pointer.partition_by:
            reader = reader.option("basePath", f"{self.location}/data")
        df = reader.load([self._path(folder) for folder in pointer.folders])
        return df.select(*map(quoted, schema.names))

    def _folders_outside(
        self, pointer: _Pointer, partitions: Iterable[Partition]
    ) -> list[str]:
        excluded_paths = {
            _format_partition_path(self.partition_by, values) for values in partitions
        }
        if not excluded_paths:
            return pointer.folders
        return [
            leaf
            for folder in pointer.folders
            for leaf in self._partition_folders(pointer, folder)
            if leaf.partition("/")[2] not in excluded_paths
        ]

    def _partition_folders(self, pointer: _Pointer, folder: str) -> list[str]:
        """Expand a pointer entry into its partition folders.

        A pointer references a whole load until some of its partitions have been replaced.
        """
        is_partition = "/" in folder
        return (
            [folder]
            if is_partition
            else self._list(folder + "/*=*" * len(pointer.partition_by))
        )

    def _list(self, pattern: str) -> list[str]:
        depth = pattern.count("/") + 1
        paths = files.glob(self.spark, self._path(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def _path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _pointer(self) -> _Pointer:
        if self._pinned_at:
            return self._pinned_at
        folder = f"{self.location}/published"
        if not (version := files.find_last_file_number(self.spark, folder)):
            return _Pointer()
        return _Pointer(
            **json.loads(
                files.read_text(self.spark, files.numbered_path(folder, version))
            )
        )

    def _published(self) -> _Pointer:
        pointer = self._pointer()
        if not pointer.version:
            raise TableNotFoundError(f"no table has been published at {self.location}")
        return pointer


def _parse_load_version(load: str) -> int:
    return int(load.removeprefix("load=").partition("_")[0])


def _format_partition_path(columns: Sequence[str], values: Partition) -> str:
    if any(isinstance(value, str) for value in values):
        raise ConfigurationError(
            "partitions must be named by integers, booleans or dates"
        )
    return "/".join(
        f"{column}={NULL_FOLDER_VALUE if value is None else str(value).lower()}"
        for column, value in zip(columns, values, strict=True)
    )
