"""A versioned table store on any Hadoop-compatible file system.

Each write goes to a fresh directory that no reader knows about. Only after
Spark's job commit has finished is the state *published*, by creating one small
manifest file named after the next version number. Creating a new file is a
single atomic step on HDFS, object stores and local disks, so readers see the
previous complete state until the manifest exists, a stopped write leaves only
an unpublished directory behind, and a rerun simply writes another one.

A manifest can name several datasets (for example a ledger and the raw rows it
was derived from) so that they are published together, and can carry metadata
such as the last streaming batch applied.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MANIFESTS = "_published"
_MONTH = "_month"
# Ids are mostly hexadecimal digits, which the default codec hardly shrinks.
_COMPRESSION = "zstd"


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    The checkpoint folder is the one place every executor and the driver can
    reach; working tables and lineage cuts live below it.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return "/".join([base.rstrip("/"), "ledgerline", *parts])


def new_run_root(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique to that run."""
    return shared_root(spark, f"{job}-{uuid.uuid4().hex[:12]}")


def month_of(at: str | Column) -> Column:
    """The month a row is stored under, as 'YYYY-MM'; rows without a time share one place."""
    return F.coalesce(F.date_format(at, "yyyy-MM"), F.lit("none"))


class TableStore:
    """Published, versioned states of named tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- locations -----------------------------------------------------
    def _manifest_dir(self, table: str) -> str:
        return f"{self.root}/{table}/{_MANIFESTS}"

    def new_location(self, table: str) -> str:
        """A fresh, unpublished directory for the next state of ``table``."""
        return f"{self.root}/{table}/data/{uuid.uuid4().hex}"

    # -- manifests -----------------------------------------------------
    def versions(self, table: str) -> list[int]:
        path = self._Path(self._manifest_dir(table))
        if not self._fs.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def manifest(self, table: str, version: int | None = None) -> dict | None:
        versions = self.versions(table)
        if not versions:
            return None
        version = versions[-1] if version is None else version
        stream = self._fs.open(self._Path(f"{self._manifest_dir(table)}/{version:012d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def publish(self, table: str, paths: dict[str, str], meta: dict | None = None, complete: list[str] | None = None) -> int:
        """Publish complete datasets as the next version of ``table``.

        Each location in ``complete`` (by default every path) must hold
        Spark's commit marker; paths inside such a location need none.
        """
        for path in (paths.values() if complete is None else complete):
            if not self._fs.exists(self._Path(f"{path}/_SUCCESS")):
                raise RuntimeError(f"refusing to publish incomplete output {path}")
        versions = self.versions(table)
        version = (versions[-1] + 1) if versions else 1
        body = json.dumps({"version": version, "paths": paths, "meta": meta or {}})
        # Readers see the manifest under its name only when it is complete; a version that exists is never replaced.
        final = self._Path(f"{self._manifest_dir(table)}/{version:012d}.json")
        draft = self._Path(f"{self._manifest_dir(table)}/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        options = context._gateway.new_array(hadoop.Options.Rename, 0)
        hadoop.FileContext.getFileContext(final.toUri(), context._jsc.hadoopConfiguration()).rename(draft, final, options)
        return version

    # -- data ----------------------------------------------------------
    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        meta: dict | None = None,
        part: str = "data",
    ) -> str:
        """Write ``df`` to a new location and publish it; returns the location."""
        path = self.write_unpublished(table, df, partition_by)
        self.publish(table, {part: path}, meta)
        return path

    def write_unpublished(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self.new_location(table)
        writer = df.write.mode("errorifexists").format("parquet").option("compression", _COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def write_clustered(self, table: str, df: DataFrame, key: str, order: str | None = None, publish: bool = False) -> DataFrame:
        """Write ``df`` to a new location with rows of equal ``key`` kept together; return it as read back.

        The returned frame joins and groups by ``key`` without another
        shuffle. Only this frame knows the layout: to other readers the files
        are plain Parquet. ``df`` should come from a grouping or join by
        ``key``, or each task writes a file for every cluster. Rows in
        ``order``, such as by time, take less space.
        """
        path = self.new_location(table)
        # Spark reads the layout from its catalog alone. The entry goes once it is read; the files of an external table stay.
        entry = f"ledgerline_{uuid.uuid4().hex}"
        clusters = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.write.format("parquet").option("compression", _COMPRESSION).option("path", path).bucketBy(clusters, key)
        (writer if order is None else writer.sortBy(order)).saveAsTable(entry)
        try:
            stored = self.spark.table(entry)
        finally:
            self.spark.sql(f"DROP TABLE {entry}")
        if publish:
            self.publish(table, {"data": path})
        return stored

    def location(self, table: str, part: str = "data") -> str | None:
        manifest = self.manifest(table)
        return None if manifest is None else manifest["paths"][part]

    def read(self, table: str, part: str = "data", schema: StructType | None = None) -> DataFrame | None:
        """The latest published state of ``table``, or None before the first publish."""
        path = self.location(table, part)
        if path is None:
            return None
        reader = self.spark.read.format("parquet")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def meta(self, table: str) -> dict:
        manifest = self.manifest(table)
        return {} if manifest is None else manifest.get("meta", {})

    # -- tables kept by month --------------------------------------------
    def months(self, table: str) -> dict[str, str]:
        """The location of each month of a table written by :meth:`write_months`."""
        manifest = self.manifest(table)
        return {} if manifest is None else {k[2:]: v for k, v in manifest["paths"].items() if k.startswith("m=")}

    def write_months(self, table: str, rows: DataFrame, at: str, replaced: list[str] | None = None, meta: dict | None = None) -> None:
        """Publish ``rows``, split by month of column ``at``, in place of the ``replaced`` months (by default all).

        The other months are carried into the new version as they are, so a
        change costs the months it touches, and so are metadata unless new
        ones are given. The table's schema is published
        with it: a column that only some months have is NULL in the others.
        """
        carried = {} if replaced is None else {m: p for m, p in self.months(table).items() if m not in replaced}
        if meta is None and replaced is not None:
            meta = self.meta(table)
        fields = {f.name: f for f in rows.schema}
        if carried:
            fields = {f.name: f for f in self.month_schema(table)} | fields
        location = self.new_location(table)
        rows.withColumn(_MONTH, month_of(at)).write.mode("errorifexists").partitionBy(_MONTH).parquet(location, compression=_COMPRESSION)
        for status in self._fs.listStatus(self._Path(location)):
            name = status.getPath().getName()
            if name.startswith(f"{_MONTH}="):
                carried[name.split("=", 1)[1]] = f"{location}/{name}"
        schema = StructType(list(fields.values())).jsonValue()
        self.publish(table, {f"m={m}": p for m, p in carried.items()}, {**(meta or {}), "schema": schema}, complete=[location])

    def month_schema(self, table: str) -> StructType:
        return StructType.fromJson(self.meta(table)["schema"])

    def months_of_keys(self, table: str, rows: DataFrame, key: str, at: str, keys: DataFrame | None = None) -> list[str]:
        """The months in which ``keys`` (by default those of ``rows``) are stored now or ``rows`` will be; reads two columns of the table."""
        homes = rows.select(month_of(at).alias(_MONTH))
        current = self.read_months(table)
        if current is not None:
            stored = current.select(key, at).join((rows if keys is None else keys).select(key), key, "left_semi")
            homes = homes.unionByName(stored.select(month_of(at).alias(_MONTH)))
        return [r[0] for r in homes.distinct().collect()]

    def read_months(self, table: str, only: list[str] | None = None) -> DataFrame | None:
        """The latest state of a table kept by month, or just some of its months; None before the first publish."""
        if self.manifest(table) is None:
            return None
        schema = self.month_schema(table)
        paths = [p for m, p in self.months(table).items() if only is None or m in only]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
