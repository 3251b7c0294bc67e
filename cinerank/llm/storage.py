"""Binary files in the shared storage that executors and driver both reach, this package's code among them."""

from __future__ import annotations

import io
import posixpath
import zipfile
from pathlib import Path

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cinerank.session import work_dir

_PACKAGE = Path(__file__).parents[1]
_shipped: set[str] = set()


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, ...) and the path on it."""
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    store, folder = open_store(path)
    store.create_dir(folder, recursive=True)


def move(folder: str, temporary: str, final: str) -> None:
    """Gives a finished file its name. Repeating a move that already happened does nothing."""
    store, root = open_store(folder)
    source, target = posixpath.join(root, temporary), posixpath.join(root, final)
    if store.get_file_info(source).type != fs.FileType.NotFound:
        store.move(source, target)


def spread_files(manifest: DataFrame) -> DataFrame:
    """``manifest`` with about one ``file`` a task. So few rows would else be merged into one task,
    which would read all the files."""
    return manifest.repartition(max(manifest.count(), 1), "file")


def ship_code(spark: SparkSession) -> None:
    """Hands this package to executors that do not have it installed, once per application.

    Jobs call it; call it once yourself before using operators on such a cluster. As a file, not pickled
    with each task, the package keeps loaded vocabularies from one task to the next.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(_PACKAGE.rglob("*.py")):
            archive.write(file, file.relative_to(_PACKAGE.parent))
    folder = work_dir(spark, "code")
    make_folder(folder)
    store, root = open_store(folder)
    with store.open_output_stream(f"{root}/{_PACKAGE.name}.zip") as out:
        out.write(data.getvalue())
    context.addPyFile(f"{folder}/{_PACKAGE.name}.zip")
    _shipped.add(context.applicationId)
