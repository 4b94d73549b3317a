"""Small file-system operations through Hadoop's FileSystem, so that they work
on any storage Spark can write to (local, HDFS, object stores)."""

import contextlib

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``; fails if ``target`` exists, even as an
    empty folder, instead of moving ``source`` into it."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    sc = spark.sparkContext
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    options = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        if fs.exists(dst):
            raise FileExistsError(f"output already exists: {target}")
        context.rename(fs.makeQualified(src), fs.makeQualified(dst), options)
    except Py4JJavaError as failure:
        raise OSError(f"could not move {source} to {target}") from failure


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker), replacing any existing one."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


# Paths this library began to write in this run, and those still being written.
_made: set[str] = set()
_open: set[str] = set()


@contextlib.contextmanager
def making(path: str):
    """While a path is written: it is this run's own from then on, and nothing deletes
    it before the writing has ended, well or not."""
    _made.add(path)
    _open.add(path)
    try:
        yield path
    finally:
        _open.discard(path)


def is_own(path: str) -> bool:
    """Whether this run made the path and has ended writing it."""
    return path in _made and path not in _open


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this run made itself (see ``making``).  Any other
    path, whoever names it, is refused."""
    if not is_own(path):
        raise PermissionError(f"not made in this run: {path}")
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
