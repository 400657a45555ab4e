"""Layer tables: bronze, silver and gold databases in the session catalog.

Every table lies in a folder under a warehouse root (Parquet; the format is a
parameter). A write never touches what is stored: its rows go to a new folder, and then a
new version of the table is written beside the earlier ones, a small file that
lists the table's schema and folders. Writing that file is the one step that
changes the table, so a job stopped at any moment leaves the old table or the new
one, and can simply be run again. Readers keep the version that they began
with. Earlier versions and folders of stopped writes are left to the storage's
retention rules.

A write replaces the table's contents; one whose columns or types differ from
the stored table is refused before anything is written, unless schema
replacement is asked for explicitly. An append keeps the stored folders and adds one.
The session catalog has a view of each table, for use in SQL.

The warehouse root defaults to a folder under ``spark.checkpoint.dir``, the
shared folder a cluster names for durable intermediate data. Only when the
session names none (a local run or a test) does the library choose its own.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")

#: The property that marks a view in the catalog as a warehouse's own.
OWNER = "stored_by=indicator_warehouse"
OWNED = "'stored_by' = 'indicator_warehouse'"


class SchemaMismatchError(ValueError):
    """Raised when a write would silently change a stored table's schema."""


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for durable data: ``spark.checkpoint.dir``.

    A cluster must name one. When a local session names none, a fresh local folder is made and registered as the
    checkpoint directory, so later calls in the same session agree on it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class ForeignTableError(ValueError):
    """Raised when a table's name is taken by one that no warehouse stored."""


def _comparable(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Warehouse:
    """Reads and writes the layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet") -> None:
        self.spark = spark
        self.root = (root or f"{shared_folder(spark)}/warehouse").rstrip("/")
        self.fmt = fmt

    @classmethod
    def for_landing(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> Warehouse:
        """The warehouse built from one landing folder: its own root under the
        shared folder, so warehouses of different landing zones never mix."""
        digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{shared_folder(spark)}/warehouse/{digest}", fmt)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's database when absent."""
        if not self.spark.catalog.databaseExists(layer):
            try:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
            except Exception:
                # another job created it between the check and the statement
                if not self.spark.catalog.databaseExists(layer):
                    raise

    def _versions(self, layer: str, name: str):
        """The file system of a table's version files, and their folder in it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, name)}/_versions")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def version(self, layer: str, name: str) -> dict | None:
        """The table's current version: its number, schema, folders and the parts appended to it. None if nothing is stored."""
        files, folder = self._versions(layer, name)
        if not files.exists(folder):
            return None
        stored = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().endswith(".json")]
        if not stored:
            return None
        stream = files.open(max(stored, key=lambda path: path.getName()))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, layer: str, name: str, before: dict | None, schema: StructType, folders: list[str], parts: dict[str, str]) -> None:
        """Make these folders the table, in one step."""
        number = before["number"] + 1 if before else 1
        files, folder = self._versions(layer, name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        draft = path(folder, f"{uuid.uuid4().hex}.draft")
        stream = files.create(draft, False)
        stream.write(json.dumps(
            {"number": number, "schema": schema.jsonValue(), "folders": folders, "parts": parts}
        ).encode("utf-8"))
        stream.close()
        if not files.rename(draft, path(folder, f"{number:08d}.json")):
            raise RuntimeError(f"{layer}.{name} was changed by another job meanwhile; run this one again")

    def stored_schema(self, layer: str, name: str) -> StructType | None:
        """Schema of the table stored under this root."""
        version = self.version(layer, name)
        return StructType.fromJson(version["schema"]) if version else None

    def has_part(self, layer: str, name: str, part: str) -> bool:
        """Whether the stored table holds the rows once appended under this name."""
        version = self.version(layer, name)
        return version is not None and part in version["parts"]

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a whole stored table, and point the catalog's view at this root's copy.

        The folder itself is read where a stream maintains it."""
        version = self.version(layer, name)
        self._show(layer, name, version)
        if version is None:
            return self.spark.read.format(self.fmt).load(self.path(layer, name))
        reader = self.spark.read.format(self.fmt)
        if self.fmt == "parquet":
            return reader.schema(StructType.fromJson(version["schema"])).load(self._paths(layer, name, version))
        return reduce(DataFrame.unionByName, [reader.load(p) for p in self._paths(layer, name, version)])

    def read_part(self, layer: str, name: str, part: str) -> DataFrame:
        """The rows that were appended under this name."""
        version = self.version(layer, name)
        path = f"{self.path(layer, name)}/{version['parts'][part]}"
        return self.spark.read.format(self.fmt).schema(StructType.fromJson(version["schema"])).load(path)

    def _paths(self, layer: str, name: str, version: dict | None) -> list[str]:
        path = self.path(layer, name)
        return [f"{path}/{folder}" for folder in version["folders"]] if version else [path]

    def _check_name(self, layer: str, name: str) -> None:
        """Refuse a name that the catalog gives to a table or view which no warehouse stored."""
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            details = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").collect()}
            if details.get("Type") != "VIEW" or OWNER not in (details.get("Table Properties") or ""):
                raise ForeignTableError(f"{layer}.{name} exists and was not stored by a warehouse; it is left as it is")

    def _show(self, layer: str, name: str, version: dict | None) -> None:
        self.ensure_layer(layer)
        self._check_name(layer, name)
        rows = " UNION ALL ".join(f"SELECT * FROM {self.fmt}.`{p}`" for p in self._paths(layer, name, version))
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` TBLPROPERTIES ({OWNED}) AS {rows}")

    def _guard(self, df: DataFrame, layer: str, name: str, before: dict | None) -> None:
        if before is None:
            return
        existing = _comparable(StructType.fromJson(before["schema"]))
        if existing != _comparable(df.schema):
            raise SchemaMismatchError(
                f"{layer}.{name} stores {existing}; refusing {_comparable(df.schema)} without replace_schema=True"
            )

    def _store(self, df: DataFrame, layer: str, name: str) -> str:
        """Write the rows to a new folder and return its name."""
        folder = f"rows-{uuid.uuid4().hex}"
        df.write.format(self.fmt).save(f"{self.path(layer, name)}/{folder}")
        return folder

    def write(self, df: DataFrame, layer: str, name: str, replace_schema: bool = False) -> DataFrame:
        """Replace table ``layer.name`` with ``df`` and return the stored table.

        Storing twice leaves one copy; ``df`` may be made from the table itself. A changed schema raises
        :class:`SchemaMismatchError` and leaves the stored table intact unless
        ``replace_schema`` is true, in which case data and schema are replaced.
        """
        self.ensure_layer(layer)
        self._check_name(layer, name)
        before = self.version(layer, name)
        if not replace_schema:
            self._guard(df, layer, name, before)
        self._switch(layer, name, before, df.schema, [self._store(df, layer, name)], {})
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str, part: str, anew: bool = False) -> DataFrame:
        """Add rows to a table, once: a ``part`` that the table holds already is not added again.

        With ``anew``, the part replaces what the table held. A later :meth:`write` replaces all parts."""
        self.ensure_layer(layer)
        self._check_name(layer, name)
        before = self.version(layer, name)
        self._guard(df, layer, name, before)
        if before is None or part not in before["parts"]:
            folders, parts = (before["folders"], before["parts"]) if before and not anew else ([], {})
            added = self._store(df, layer, name)
            self._switch(layer, name, before, df.schema, [*folders, added], {**parts, part: added})
        return self.read(layer, name)


def export_csv(monthly: DataFrame, path: str) -> None:
    """Write the monthly publication table as CSV part files: header
    'date,indicator,value', comma separator, dot decimals, rows ordered by
    indicator then month. The folder is replaced; the sort is a range
    partitioning, so the export is written by many tasks in parallel."""
    (
        monthly.select("date", "indicator", "value")
        .orderBy("indicator", "date")
        .write.mode("overwrite")
        .option("header", True)
        # Published names keep their blanks ('SELIC ' is its own indicator).
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its declared schema."""
    return (
        spark.read.schema("date string, indicator string, value double")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
