"""Single objects of a store, each a file named by its key under one root.

The root can be a path that all machines share or an address that Arrow's file
systems read and write (``file://``, ``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

from tessera.session import ship_package


def _store(root: str) -> tuple[fs.FileSystem, str]:
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root.removeprefix("file:")


def _place(base: str, key: str | None) -> str:
    """The path of a key; keys that would leave the store are refused."""
    if not key or key.startswith("/") or not {"", ".", ".."}.isdisjoint(key.split("/")):
        raise ValueError(f"not an object key: {key!r}")
    return posixpath.join(base, key)


@contextmanager
def _written(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """A new object, written under a hidden name and renamed when it is complete."""
    folder = posixpath.dirname(path)
    staged = posixpath.join(folder, f".{uuid.uuid4().hex}")
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(staged) as out:
        yield out
    store.move(staged, path)


def write_objects(objects: DataFrame, root: str) -> None:
    """Write each row of ``objects`` (object_key, content) as the object of that key.

    A reader never sees half an object, and a task that runs twice leaves it
    once. Of rows with one key, any can be the last. Null content gives an empty
    object.
    """
    ship_package(objects.sparkSession)

    def put(rows: Iterable[Row]) -> None:
        store, base = _store(root)
        for row in rows:
            with _written(store, _place(base, row["object_key"])) as out:
                out.write(bytes(row["content"] or b""))

    objects.select("object_key", "content").foreachPartition(put)


def write_texts(parts: DataFrame, root: str) -> None:
    """Write one text object per key: its ``head``, the ``item`` of every row by
    ``position`` with commas between, and its ``tail``.

    Rows pass through one by one, so an object may be larger than a task's memory.
    """
    ship_package(parts.sparkSession)

    def put(rows: Iterable[Row]) -> None:
        store, base = _store(root)
        for key, items in groupby(rows, itemgetter("object_key")):
            with _written(store, _place(base, key)) as out:
                row = next(items)
                out.write((row["head"] + row["item"]).encode())
                for row in items:
                    out.write(("," + row["item"]).encode())
                out.write(row["tail"].encode())

    (parts.select("object_key", "position", "head", "item", "tail").repartition("object_key")
     .sortWithinPartitions("object_key", "position").foreachPartition(put))


def fetch_objects(named: DataFrame, root: str, key: str = "object_key") -> DataFrame:
    """Add ``content`` and ``fetch_error`` to ``named``: tasks open just the objects it names.

    A key without an object, or one that is null or no valid key, gives a row
    with null content and the reason.
    """
    ship_package(named.sparkSession)
    kept = [f for f in named.schema.fields if f.name not in ("content", "fetch_error")]

    def get(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        for batch in batches:
            # A few rows at a time: images can be large.
            for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                found: list[tuple[bytes | None, str | None]] = []
                for name in part.column(key).to_pylist():
                    try:
                        with store.open_input_stream(_place(base, name)) as source:
                            found.append((source.read(), None))
                    except FileNotFoundError:
                        found.append((None, f"object not found: {name}"))
                    except (OSError, ValueError) as error:
                        found.append((None, str(error)))
                content, errors = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(content, pa.binary()), pa.array(errors, pa.string())],
                    names=[*(f.name for f in kept), "content", "fetch_error"])

    return named.mapInArrow(get, T.StructType([*kept, T.StructField("content", T.BinaryType()),
                                               T.StructField("fetch_error", T.StringType())]))
