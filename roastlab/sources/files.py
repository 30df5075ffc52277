"""Single files in the storage that Spark's executors share, through Hadoop's file systems."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """Hadoop's path and file system for ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(place), system


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as tables need it."""
    return _open(spark, path)[0].toString()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its final name. A reader of ``target`` finds the earlier file or this one, never a part."""
    hadoop, context = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext
    overwrite = context._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    (old, _), (new, _) = _open(spark, source), _open(spark, target)
    hadoop.FileContext.getFileContext(new.toUri(), context._jsc.hadoopConfiguration()).rename(old, new, overwrite)


def only_part(spark: SparkSession, folder: str) -> str:
    """The single file that Spark wrote into ``folder``."""
    place, system = _open(spark, f"{folder}/part-*")
    (part,) = system.globStatus(place)
    return part.getPath().toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is in a file system that tasks open as their own."""
    return _open(spark, path)[0].toUri().getScheme() == "file"


def _copy_to_place(piece: tuple[str, str, int]) -> None:
    source, target, place = piece
    with open(source, "rb") as lines, open(target, "r+b") as whole:
        whole.seek(place)
        shutil.copyfileobj(lines, whole, 1 << 20)


def join_parts(spark: SparkSession, folder: str, header: bytes, target: str) -> None:
    """Make one file of a header and the part files in a mounted ``folder``, in their order.

    One task per part copies it to its place. ``target`` is replaced at the end.
    """
    pattern, system = _open(spark, f"{folder}/part-*")
    joined, _ = _open(spark, f"{folder}/_joined")
    whole, place, pieces = joined.toUri().getPath(), len(header), []
    for part in sorted(system.globStatus(pattern), key=lambda part: part.getPath().getName()):
        pieces.append((part.getPath().toUri().getPath(), whole, place))
        place += part.getLen()
    with open(whole, "wb") as file:
        file.write(header)
        file.truncate(place)
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(_copy_to_place)
    folder_of_target, name = os.path.split(_open(spark, target)[0].toUri().getPath())
    if os.path.exists(os.path.join(folder_of_target, f".{name}.crc")):
        # Hadoop kept a checksum of an earlier file; an empty one, which it passes over, moves to its place
        with open(os.path.join(os.path.dirname(whole), "._joined.crc"), "wb"):
            pass
    replace_file(spark, joined.toString(), target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file as a whole."""
    place, system = _open(spark, f"{path}.new")
    stream = system.create(place, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    replace_file(spark, f"{path}.new", path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The contents of a small text file; None if there is none."""
    place, system = _open(spark, path)
    if not system.exists(place):
        return None
    stream = system.open(place)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run."""
    place, system = _open(spark, folder)
    system.delete(place, True)
