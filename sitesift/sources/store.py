"""A versioned store of Parquet tables with atomic multi-table commits.

::

    <root>/data/<table>-<id>/       immutable Parquet data
    <root>/versions/00000007.json   manifest listing each table's folders in version 7

A job writes new data folders and then publishes a small manifest that references them. Readers
never see a partial version, open snapshots stay valid, and an interrupted job needs no recovery.
This module never deletes data files; ``Store.unused_folders`` lists what can be removed.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract
from pyspark.sql.types import StructType

from sitesift.scaling import Measured, unskewed_lookup_join, measure
from sitesift.session import run_concurrently, scratch_path
from sitesift.sources.files import HadoopFileSystem, escape_glob


@dataclass(frozen=True)
class TableMetadata:
    """The manifest entry for a table, whose data is the union of its ``folders``.

    Files are sorted by ``order``. If ``group_by`` is set, each folder is hash-partitioned by that
    column. The buckets match Spark's shuffle partitions, so data already shuffled by the column
    produces only one file per bucket.
    """

    schema: dict
    folders: list[str]
    order: list[str]
    group_by: str | None
    n_buckets: int

    def bucket_of(self, value: Column | str) -> Column:
        return pmod(F.hash(value), lit(self.n_buckets))


class NothingPublished(FileNotFoundError):
    """The store has no complete version."""


class Store:
    """A versioned table store at ``root``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.data_dir = f"{self.root}/data"
        self._newest_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Store":
        """Create an empty store in the session's shared scratch space."""
        return cls(spark, scratch_path(spark, name))

    def child(self, name: str) -> "Store":
        """Return an independent store in a subfolder."""
        return Store(self.spark, f"{self.root}/{name}")

    def version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"

    def current_version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        if not self._newest_seen:
            name = self.files.last_match(f"{escape_glob(self.root)}/versions/*.json")
            self._newest_seen = int(name.removesuffix(".json")) if name else 0
        while self.files.exists(self.version_file(self._newest_seen + 1)):
            self._newest_seen += 1
        return self._newest_seen

    def open(self, version: int | None = None) -> "Snapshot":
        """Open ``version`` (default: latest). Raises ``NothingPublished`` if missing."""
        version = version or self.current_version()
        if not self.files.exists(self.version_file(version)):
            version_label = f"version {version}" if version else "complete version"
            raise NothingPublished(
                f"no {version_label} has been published in {self.root}"
            )
        manifest = json.loads(self.files.read_text(self.version_file(version)))
        return Snapshot(self, version, **manifest)

    def rebuild(self) -> "Draft":
        """Start an empty draft of the next version."""
        return Draft(self, self.current_version() + 1, {}, {}, {})

    def amend(self) -> "Draft":
        """Start a draft from the current version, or an empty draft if there is none."""
        return self.open().amend() if self.current_version() else self.rebuild()

    def publish(self, **tables: DataFrame) -> "Snapshot":
        """Publish a new version that contains only ``tables``."""
        draft = self.rebuild()
        run_concurrently(
            self.spark, *(lambda n=name: draft.write(n, tables[n]) for name in tables)
        )
        return draft.publish()

    def build_once(
        self, inputs: dict, build_fn: Callable[["Draft"], object]
    ) -> "Snapshot":
        """Rebuild with ``build_fn``, unless the current version was built from the same ``inputs``.

        This lets a restarted job skip completed stages.
        """
        if (
            self.current_version()
            and (snapshot := self.open()).notes.get("inputs") == inputs
        ):
            return snapshot
        draft = self.rebuild()
        build_fn(draft)
        return draft.publish(inputs=inputs)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data paths not referenced by the latest ``keep_versions`` versions.

        Only call this while no job is writing to the store.
        """
        latest_version = self.current_version()
        referenced = set()
        for version in range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        ):
            snapshot = self.open(version)
            referenced.update(snapshot.attachments.values())
            for table in snapshot.tables.values():
                referenced.update(table.folders)
        names = self.files.names(self.data_dir)
        return [f"{self.data_dir}/{name}" for name in names if name not in referenced]


class Snapshot:
    """A store version with its ``tables``, file ``attachments`` and custom metadata (``notes``)."""

    def __init__(
        self, store: Store, version: int, tables: dict, attachments: dict, notes: dict
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.tables = {
            name: TableMetadata(**metadata) for name, metadata in tables.items()
        }
        self.attachments = dict(attachments)
        self.notes = dict(notes)

    def describe(self) -> dict:
        """Return this version's manifest."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return {"tables": tables, "attachments": self.attachments, "notes": self.notes}

    def amend(self) -> "Draft":
        """Start a draft of the next version from this snapshot."""
        return Draft(self.store, self.version + 1, **self.describe())

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if not self.has(name):
            raise KeyError(
                f"{self.store.root} has no table {name!r}, only {sorted(self.tables)}"
            )
        return self._scan(name, self.tables[name].folders)

    def read_group(self, name: str, value: str) -> DataFrame:
        """Read the rows whose ``group_by`` column equals ``value``, listing only that bucket."""
        table = self.tables[name]
        hadoop_fs = self.store.files
        bucket = self.spark.range(1).select(table.bucket_of(lit(value))).first()[0]
        folders = (f"{folder}/bucket={bucket}" for folder in table.folders)
        existing_folders = [
            folder
            for folder in folders
            if hadoop_fs.exists(f"{self.store.data_dir}/{folder}")
        ]
        return self._scan(name, existing_folders).where(col(table.group_by) == value)

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self.tables[name].schema))
        paths = (f"{self.store.data_dir}/{folder}" for folder in folders)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def read_if_present(self, name: str) -> DataFrame | None:
        return self.read(name) if self.has(name) else None

    def attachment(self, name: str) -> str:
        """Return the path of a file attached to this version."""
        return f"{self.store.data_dir}/{self.attachments[name]}"


class Draft(Snapshot):
    """An unpublished next version, visible only to its writer."""

    def write(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        presorted: bool = False,
        group_by: str | None = None,
    ) -> DataFrame:
        """Create or overwrite a table and read it back.

        Each file is sorted by ``sort_by``; set ``presorted`` if ``df`` is already sorted. See
        ``TableMetadata`` for ``group_by``.
        """
        if sort_by and not (presorted or group_by):
            df = df.sortWithinPartitions(*sort_by)
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.tables[name] = TableMetadata(
            df.schema.jsonValue(), [], list(sort_by), group_by, n_buckets
        )
        self.append(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table as a new folder, creating the table if needed."""
        if self.has(name):
            self._set_folders(name, [*self.tables[name].folders, self._save(name, df)])
        else:
            self.write(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        replaces: DataFrame | None = None,
    ) -> None:
        """Rewrite a table, deleting rows that match ``replaces`` on ``key_cols`` and adding ``df``.

        ``replaces`` defaults to ``df``; include additional keys in it to delete them. Creates the
        table if needed.
        """
        if not self.has(name):
            self.write(name, df)
            return
        keys = measure((df if replaces is None else replaces).select(*key_cols))
        merged_df = self._without(name, self.tables[name].folders, keys).unionByName(df)
        self._set_folders(name, [self._save(name, merged_df)])

    def delete(self, name: str, keys: Measured) -> None:
        """Delete the rows that match ``keys``, rewriting only the affected folders."""
        if keys.empty:
            return
        source_folder = regexp_extract(
            "_metadata.file_path", ".*/data/([^/]+)/", 1
        ).alias("_folder")
        key_locations = self.read(name).select(*keys.rows.columns, source_folder)
        affected_folders = unskewed_lookup_join(
            key_locations, keys, keys.rows.columns, "left_semi"
        ).select("_folder")
        rewritten = {
            folder: self._save(name, self._without(name, [folder], keys))
            for (folder,) in affected_folders.distinct().collect()
        }
        self._set_folders(
            name, [rewritten.get(old, old) for old in self.tables[name].folders]
        )

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite a table of running totals by applying ``aggregate_fn`` to its rows and ``df``."""
        if self.has(name):
            df = self.read(name).unionByName(df)
        self.write(name, aggregate_fn(df), sort_by=key_cols)

    def _without(self, name: str, folders: Sequence[str], keys: Measured) -> DataFrame:
        """Anti-join ``folders`` with ``keys``, restoring the table layout if the join shuffles."""
        table = self.tables[name]
        df = unskewed_lookup_join(
            self._scan(name, folders), keys, keys.rows.columns, "left_anti"
        )
        if table.group_by and not keys.small:
            return df.hint("rebalance", table.group_by)
        if table.order and not keys.small:
            return df.repartitionByRange(*table.order).sortWithinPartitions(table.order)
        return df

    def _save(self, name: str, df: DataFrame) -> str:
        table = self.tables[name]
        folder = f"{name}-{uuid.uuid4().hex}"
        expected_dtypes = {
            c.name: c.dataType.simpleString() for c in StructType.fromJson(table.schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        partition_col = "bucket" if table.group_by else None
        if partition_col:
            df = df.withColumn(partition_col, table.bucket_of(table.group_by))
            df = df.sortWithinPartitions(partition_col, *table.order)
        df.write.parquet(f"{self.store.data_dir}/{folder}", partitionBy=partition_col)
        return folder

    def _set_folders(self, name: str, folders: list[str]) -> None:
        self.tables[name] = replace(self.tables[name], folders=folders)

    def attach(self, name: str) -> str:
        """Reserve a path for an attachment, which the caller must write before publishing."""
        self.attachments[name] = f"{uuid.uuid4().hex}-{name}"
        return self.attachment(name)

    def publish(self, **notes) -> Snapshot:
        """Commit this version. Raises ``FileExistsError`` if another job published it first."""
        self.notes |= notes
        manifest_json = json.dumps(self.describe()).encode()
        self.store.files.write_whole(
            self.store.version_file(self.version), [manifest_json], replace=False
        )
        return Snapshot(self.store, self.version, **json.loads(manifest_json))
