"""Small file-system operations through Hadoop's FileSystem API.

These work on any Hadoop-compatible URI (``file://``, ``hdfs://``, ``s3a://``)
the cluster is configured for, from the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path on a local or mounted disk, None for other file systems."""
    fs, p = _fs(spark, path)
    return p.toUri().getPath() if fs.getUri().getScheme() == "file" else None


@contextmanager
def listed_by_cores(spark: SparkSession) -> Iterator[None]:
    """Tables read within are listed by a few tasks for each core; by default each of thousands of folders has its own."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether a glob pattern matches at least one path."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a commit marker."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder within one file system; False between two, where it must be copied. Errors are raised."""
    here, s = _fs(spark, src)
    there, d = _fs(spark, dst)
    if not here.getUri().equals(there.getUri()):
        return False
    there.mkdirs(d.getParent())
    if not here.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")
    return True


def rename_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Give a file a name that is still free; False, and nothing moves, when it is taken."""
    context, hadoop = spark.sparkContext, spark.sparkContext._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(src), hadoop.Path(dst)
    files = hadoop.FileContext.getFileContext(source.getFileSystem(context._jsc.hadoopConfiguration()).getUri(), context._jsc.hadoopConfiguration())
    options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").NONE
    try:
        files.rename(source, target, options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True
