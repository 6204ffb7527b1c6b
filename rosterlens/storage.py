"""Storage for intermediate results that survives executor loss, plus file operations that Spark's writers lack.

Intermediate results are written under the shared folder configured in ``spark.checkpoint.dir``. This module only
deletes folders that the running application created.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.file_stretches import BLOCK_PARQUET_OPTIONS, pack_lines, write_blocks

# The file system and path of every managed folder, i.e. those this application created and may delete.
_own_folders: dict[str, tuple] = {}

# Serializes renames: on a local file system, checking the target and renaming are not atomic.
_rename_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out, since only there do all tasks see the same disk.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="rosterlens-")
        )
    return configured_dir or context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for tables that back lazily evaluated results. It is deleted when the application exits."""
    folder = new_temp_path(spark, purpose)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def create_managed_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Create a folder that :func:`remove_managed_folder` can delete, by default under the checkpoint root."""
    folder = f"{parent or get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _own_folders[posixpath.basename(folder)] = _resolve_hadoop_path(
        spark, folder
    )
    file_system.mkdirs(path)
    return folder


def remove_managed_folder(folder: str) -> bool:
    """Delete a folder if :func:`create_managed_folder` created it in this application; otherwise return False."""
    if entry := _own_folders.pop(posixpath.basename(folder), None):
        file_system, path = entry
        file_system.delete(path, True)
    return entry is not None


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary folder for intermediate files and delete it on exit."""
    folder = create_managed_folder(spark, purpose, parent)
    try:
        yield folder
    finally:
        remove_managed_folder(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame under the checkpoint root, preserving its partitions."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str, **options) -> DataFrame:
    """Write the rows as a new Parquet table and read it back. The path must not already exist."""
    rows.write.options(**options).parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(rows: DataFrame, **options) -> DataFrame:
    """Materialize the rows under the checkpoint root so that the planner has accurate size statistics.

    A join can then broadcast them if they are small, without first shuffling its other side.
    """
    return write_table(
        rows, f"{create_session_folder(rows.sparkSession, 'measured')}/rows", **options
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a folder on any Hadoop file system, or nothing if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        yield from (
            status.getPath().getName() for status in file_system.listStatus(path)
        )


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including the empty files that Spark skips.

    The listing is parallelized directly in the JVM, so it is neither copied to Python nor embedded in the query plan.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    ).rdd()
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def fingerprint(spark: SparkSession, path: str, salt: str = "") -> str:
    """Hash the paths, sizes and modification times of the files under a path, without opening them."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    [combined_hash] = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime", F.lit(salt)))
    ).first()
    return f"{(combined_hash or 0) % 2**64:016x}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def create_file_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file. If it already exists, leave it unchanged and return False."""
    with scratch_folder(spark, "_draft", posixpath.dirname(location)) as staging_dir:
        file_system, staged_file = _resolve_hadoop_path(spark, f"{staging_dir}/file")
        stream = file_system.create(staged_file)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            _rename_path(spark, staged_file, location, "NONE")
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            return False
    return True


def read_file(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_single_file(lines_df: DataFrame, location: str) -> None:
    """Write sorted lines to a single file, replacing any existing file only once the write is complete.

    Each task sorts its own partition. Writing is also parallel if the file system is locally mounted or, like HDFS,
    can concatenate files without copying. Otherwise a file allows only one writer, so a single task streams the
    checkpointed partitions.
    """
    spark = lines_df.sparkSession
    with scratch_folder(spark, "_draft", posixpath.dirname(location)) as staging_dir:
        file_system, staging_path = _resolve_hadoop_path(spark, staging_dir)
        merged_file = None
        if file_system.hasPathCapability(staging_path, "fs.capability.paths.concat"):
            merged_file = _write_chained(lines_df, staging_dir)
        elif file_system.getUri().getScheme() == "file":
            merged_file = _write_in_place(lines_df, staging_dir, location)
        if merged_file is None:
            # Checkpoint first, or coalesce(1) would run every partition's sort in a single task.
            merged_file = _write_chained(checkpoint(lines_df).coalesce(1), staging_dir)
        _rename_path(spark, merged_file, location, "OVERWRITE")


def _write_chained(lines_df: DataFrame, staging_dir: str):
    spark = lines_df.sparkSession
    file_system, parts_dir = _resolve_hadoop_path(spark, f"{staging_dir}/parts")
    lines_df.write.option("maxRecordsPerFile", 0).text(
        f"{staging_dir}/parts", compression="none"
    )

    non_empty_files = [
        status.getPath()
        for status in file_system.listStatus(parts_dir)
        if status.getLen()
    ]
    parts = {
        int(match[1]): path
        for path in non_empty_files
        if (match := re.match(r"part-(\d+)", path.getName()))
    }
    _, merged_file = _resolve_hadoop_path(spark, f"{staging_dir}/parts/whole")
    file_system.create(merged_file).close()
    if len(parts) == 1:
        [merged_file] = parts.values()
    elif parts:
        file_system.concat(
            merged_file,
            _to_java_array(
                spark, "Path", [parts[part_id] for part_id in sorted(parts)]
            ),
        )
    return merged_file


def _write_in_place(lines_df: DataFrame, staging_dir: str, location: str):
    spark, (parent, name) = lines_df.sparkSession, posixpath.split(location)
    file_system, merged_file = _resolve_hadoop_path(spark, f"{staging_dir}/whole")
    local_dir = file_system.makeQualified(merged_file).getParent().toUri().getPath()
    blocks_df = write_table(
        pack_lines(lines_df), f"{staging_dir}/blocks", **BLOCK_PARQUET_OPTIONS
    )
    if not write_blocks(blocks_df, f"{local_dir}/whole"):
        return None
    if exists(spark, f"{parent}/.{name}.crc"):
        # Hadoop would verify the new file against the old checksums. The rename replaces them with this empty file.
        open(f"{local_dir}/.whole.crc", "xb").close()
    return merged_file


def _rename_path(spark: SparkSession, path, location: str, mode: str) -> None:
    file_system, target = _resolve_hadoop_path(spark, location)
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    rename_options = _to_java_array(
        spark, "Options$Rename", [getattr(hadoop, "Options$Rename").valueOf(mode)]
    )
    with _rename_lock:
        context.rename(
            file_system.makeQualified(path),
            file_system.makeQualified(target),
            rename_options,
        )


def _to_java_array(spark: SparkSession, hadoop_class: str, items: list):
    array = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm.org.apache.hadoop.fs, hadoop_class), len(items)
    )
    for index, item in enumerate(items):
        array[index] = item
    return array


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
