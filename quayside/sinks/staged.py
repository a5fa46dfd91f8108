"""Staged Parquet tables made of per-batch folders, and their compaction.

A table is a folder of ``batch=<id>`` sub-folders.  Writing a batch
overwrites only its own folder, so a batch that runs twice (a replay after a
crash between write and commit) leaves one copy, while a new id appends.
Readers see every batch as one table, which is the staged feed.

Small batches make many small files.  Compaction rewrites them into a folder
below ``_compacted`` and then adds one row to the table's log: the new folder,
and the folders that it replaces.  That row is what readers go by, so they turn
from the old files to the new ones at once, and a stop before it changes nothing
for them.  A batch that is replayed after it was replaced stays replaced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import setting
from quayside.sources.files import child_names, listing_together, read_listed, remove_folders

FILE_BYTES = 128 << 20
# Spark counts 4 MB for opening a file.  To ask for its size opens nothing, so a task can ask for many.
SIZE_COST = str(64 << 10)
# Folders that this run wrote, and tables that it began; only these are ever removed.
_written: set[str] = set()


def write_batch(df: DataFrame, table_path: str, batch_id: str) -> None:
    """Write (or rewrite) one batch of a staged table."""
    path = f"{table_path.rstrip('/')}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    _written.add(path)


def write_deliveries(rows: DataFrame, table_path: str) -> None:
    """Append the rows of each ``file_id`` as a batch of its own, in one data file; the same delivery replaces itself."""
    table = table_path.rstrip("/")
    if not child_names(rows.sparkSession, table):
        _written.add(table)
    rows.withColumn("batch", F.col("file_id")).repartition("file_id").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table)


def read_if_exists(spark: SparkSession, table_path: str) -> DataFrame | None:
    """A Parquet folder with its batch column, or None if there is no such folder; other errors are raised."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _folders(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """Folders that readers see, and those that compaction has replaced, relative to the table."""
    log = read_if_exists(spark, f"{table}/_compacted/log")
    entries = [] if log is None else log.collect()
    replaced = {name for entry in entries for name in entry["replaced"]}
    batches = [name for name in child_names(spark, table) if name.startswith("batch=")]
    present = [*batches, *(entry["folder"] for entry in entries)]
    return [name for name in present if name not in replaced], [name for name in batches if name in replaced]


def staged_files(spark: SparkSession, table_path: str) -> int:
    """Number of data files that readers of the table see."""
    return len(read_staged(spark, table_path).inputFiles()) if _folders(spark, table_path.rstrip("/"))[0] else 0


def read_staged(spark: SparkSession, table_path: str) -> DataFrame:
    """Every batch of a staged table as one DataFrame; a missing table raises."""
    table = table_path.rstrip("/")
    with listing_together(spark):
        if "_compacted" not in child_names(spark, table):
            return spark.read.parquet(table).drop("batch")
        return spark.read.parquet(*(f"{table}/{name}" for name in _folders(spark, table)[0]))


def _sizes(spark: SparkSession, table: str, names: list[str]) -> dict[str, tuple[int, int]]:
    """Data files in each folder and their bytes."""
    files = read_listed(spark, [f"{table}/{name}" for name in names], "binaryFile", pathGlobFilter="*.parquet")
    folder = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    with setting(spark, "spark.sql.files.openCostInBytes", SIZE_COST):
        found = {row["folder"]: (row["files"], row["bytes"]) for row in
                 files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).collect()}
    return {name: found.get(name.rpartition("/")[2], (0, 0)) for name in names}


def compact_staged(spark: SparkSession, table_path: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the small files of a staged table as files of about ``file_bytes``, and turn readers to them.

    Folders whose files are at least half that large stay as they are, so a
    table that grows is never rewritten as a whole.  Batches may be appended
    meanwhile, but only one compaction of a table may run at a time.
    """
    table = table_path.rstrip("/")
    live, _ = _folders(spark, table)
    sizes = _sizes(spark, table, live) if live else {}
    small = [name for name in live if sizes[name][1] < file_bytes / 2 * max(1, sizes[name][0])]
    if sum(sizes[name][0] for name in small) > 1:
        size, source, written = sum(sizes[name][1] for name in small), [f"{table}/{name}" for name in small], None
        while True:
            files, earlier, written = 1 + size // file_bytes, written, f"_compacted/{uuid.uuid4().hex}"
            with listing_together(spark):
                small_files = spark.read.parquet(*source)
            small_files.coalesce(files).write.parquet(f"{table}/{written}")
            _written.add(f"{table}/{written}")
            if earlier:
                _remove(spark, table, [earlier])
            # Rows take less room once they share files, so that they may need fewer.
            size, source = _sizes(spark, table, [written])[written][1], [f"{table}/{written}"]
            if files <= 1 + size // (file_bytes // 2):
                break
        spark.createDataFrame([(written, small)], "folder string, replaced array<string>").coalesce(1) \
            .write.mode("append").parquet(f"{table}/_compacted/log")


def remove_replaced(spark: SparkSession, table_path: str) -> list[str]:
    """Remove the batches that compaction has replaced, and return those that stay.

    Only what this run has written is removed.  Readers ignore the others; they
    are for the owner of the storage to delete, once no older reader needs them.
    """
    table = table_path.rstrip("/")
    return _remove(spark, table, _folders(spark, table)[1])


def _remove(spark: SparkSession, table: str, names: list[str]) -> list[str]:
    own = [name for name in names if table in _written or f"{table}/{name}" in _written]
    remove_folders(spark, [f"{table}/{name}" for name in own])
    return [name for name in names if name not in own]
