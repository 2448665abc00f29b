"""A partitioned Parquet table updated partition by partition, and a progress log.

Incremental loads touch few partitions (tenants, months, key buckets) per step. Instead of rewriting the whole
table, a step reads only the partitions it touches (their values are part of
the scan's partition filter), computes their new content, stages it,
and replaces exactly those partitions with Spark's dynamic partition
overwrite. A step is recorded in the progress log only after its partitions
are replaced; re-running an unrecorded step is safe when the step itself is
idempotent, as re-applying the same sheets is.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.session import settled

_LOG_SCHEMA = T.StructType([T.StructField("tag", T.StringType()), T.StructField("step", T.LongType()),
                            T.StructField("at", T.TimestampNTZType())])


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class ProgressLog:
    """Append-only list of completed steps, stored as Parquet.

    A step is a tag, or a tag with a number that only rises, such as a stream
    with its batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _steps(self) -> dict[str, int]:
        """The last number of every tag."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.path)
            return {r.tag: r.last for r in log.groupBy("tag").agg(F.max("step").alias("last")).collect()}
        except Exception as err:
            if not _missing(err):
                raise
            return {}

    def tags(self) -> set[str]:
        return set(self._steps())

    def reached(self, tag: str, step: int) -> bool:
        return self._steps().get(tag, -1) >= step

    def add(self, tag: str, step: int = 0) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(tag, step, now)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


#: Folders of a table kept by tenant, however many tenants there are.
TENANT_FOLDERS = 64


class PartitionedTable:
    """Rows of ``schema``, of which a step replaces those with certain values of ``partition_col``.

    By default these are tenants. There may be many thousands of them, most with few rows, so the tenants with
    the same hash share a folder. Other columns have few values, and each value a folder of its own.

    Besides its rows, a replaced partition holds a marker row, which readers
    skip: a partition whose last row went away is thereby replaced too.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col or "tenant_id"
        self.shared_folders = partition_col is None
        self.folder_col = "_folder" if self.shared_folders else self.partition_col

    def _stored(self, path: str) -> DataFrame:
        added = [T.StructField("_row", T.BooleanType())]
        if self.shared_folders:
            added.append(T.StructField(self.folder_col, T.IntegerType()))
        return self.spark.read.schema(T.StructType([*self.schema.fields, *added])).parquet(path)

    def _folder(self) -> Column:
        if not self.shared_folders:
            return F.col(self.partition_col)
        return F.pmod(F.xxhash64(self.partition_col), F.lit(TENANT_FOLDERS)).cast("int")

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows with their folder. Those of a folder come together first, in several tasks if there are many:
        otherwise every task would write a file into every folder."""
        if self.shared_folders:
            rows = rows.withColumn(self.folder_col, self._folder())
        return rows.hint("rebalance", F.col(self.folder_col))

    def _current(self) -> DataFrame | None:
        """What is stored; None if nothing has been written yet."""
        try:
            return self._stored(self.path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _rows(self, folders: list | None = None) -> DataFrame:
        stored = self._current()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        if folders is not None:
            stored = stored.where(F.col(self.folder_col).isin(folders))
        return stored.where("_row").select(*self.schema.fieldNames())

    def _rows_beside(self, keys: DataFrame) -> DataFrame:
        """Current rows of all folders that hold partitions named in ``keys``.

        The folders are fetched, so that the scan opens these only. A semi join would read the whole table:
        Spark prunes partitions by a join only if its other side is filtered.
        """
        return self._rows(self.folders_of(keys))

    def folders_of(self, keys: DataFrame) -> list:
        """The folders that hold the partitions named in ``keys`` (a frame with the partition column)."""
        folders = keys.select(self._folder().alias("of")).distinct().where("of is not null")
        return [r.of for r in folders.collect()]

    def in_folders(self, folders: list) -> DataFrame:
        """Current rows of whole folders, those of other partitions beside the touched ones included."""
        return self._rows(folders)

    def read(self) -> DataFrame:
        """All rows; none if nothing has been written yet."""
        return self._rows()

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        # No repartition by tenant: a tenant holding a third of the rows must not become one task.
        rows = self._placed(df.select(*self.schema.fieldNames(), F.lit(True).alias("_row")))
        rows.write.mode(mode).options(**options).partitionBy(self.folder_col).parquet(self.path)

    def create(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Add rows without reading or rewriting any."""
        self._write(df, "append")

    def overwrite_folders(self, df: DataFrame) -> None:
        """Replace every folder that ``df`` has rows for, and no other.

        ``df`` must hold all rows of these folders and be computed from other tables: nothing is staged.
        """
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def partitions_of(self, keys: DataFrame) -> DataFrame:
        """Current rows of the partitions named in ``keys`` (a frame with the partition column)."""
        rows = self._rows_beside(keys)
        if not self.shared_folders:
            return rows
        named = keys.select(self.partition_col).distinct()
        return rows.join(F.broadcast(named), self.partition_col, "left_semi").select(*self.schema.fieldNames())

    def replace_partitions(self, df: DataFrame, touched: DataFrame) -> None:
        """Replace the partitions named in ``touched`` (a frame with the partition column) with the rows of ``df``.

        A touched partition without rows in ``df`` ends up empty. The new content
        is staged first, so the job never overwrites a path it is reading from;
        then the staged folders overwrite their counterparts (dynamic
        partition overwrite), leaving others untouched.
        """
        stage = f"{self.path}_staging/{uuid.uuid4().hex[:12]}"
        named = touched.select(self.partition_col).distinct()
        rows = df.select(*self.schema.fieldNames())
        if self.shared_folders:
            replaced = F.broadcast(named.withColumnRenamed(self.partition_col, "_replaced"))
            others = self._rows_beside(named)
            rows = rows.unionByName(others.join(replaced, others[self.partition_col].eqNullSafe(replaced["_replaced"]), "left_anti"))
        markers = named.withColumn("_row", F.lit(False))
        rows = rows.withColumn("_row", F.lit(True)).unionByName(markers, allowMissingColumns=True)
        self._placed(rows).write.mode("errorifexists").parquet(stage)
        (self._stored(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.folder_col).parquet(self.path))
        delete_staged(self.spark, stage)

    def upsert_rows(self, rows: DataFrame, keys: list[str]) -> None:
        """Insert or replace ``rows`` by ``keys`` (the partition column among them), rewriting only
        the partitions the rows fall in."""
        from settlekit.operators.upsert import last_per_key, upsert

        if self._current() is None:
            self.create(last_per_key(rows, keys))
            return
        rows = settled(rows)
        self.replace_partitions(upsert(self.partitions_of(rows), rows.select(*self.schema.fieldNames()), keys), rows)


def delete_staged(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the same step has written."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
