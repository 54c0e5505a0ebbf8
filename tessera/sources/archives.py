"""Expand uploaded training archives on executors.

An archive is one binary value; ``mapInArrow`` opens each with ``zipfile``
where it lies, so members never pass through the driver. Member bytes are
emitted only when asked for, and only for members a caller selects, so junk
members and labels never travel as content. A per-archive bound on the
expanded size guards against archive bombs.
"""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import expressions as X
from tessera.session import ship_package, spread

LABEL_FILE = "labels.json"

# Largest total uncompressed size of an archive whose members are listed.
DEFAULT_MAX_EXPANDED_BYTES = 1 << 31

# Member bytes held before they are passed on.
FLUSH_BYTES = 16 << 20

MEMBER_ROW = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

LABEL_ROW = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("error", T.StringType()),
])

_MEMBER_ARROW = pa.schema([("object_key", pa.string()), ("member_index", pa.int32()), ("path", pa.string()),
                           ("size", pa.int64()), ("content", pa.binary()), ("error", pa.string())])
_LABEL_ARROW = pa.schema([("object_key", pa.string()), ("filename", pa.string()), ("label", pa.string()),
                          ("error", pa.string())])


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    if not content:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError):
        return None


def image_member(path: str) -> bool:
    """Member whose base name ends exactly in .jpg, .png or .jpeg."""
    return path.rsplit("/", 1)[-1].endswith(X.IMAGE_SUFFIXES)


def _expand_batches(want_content: Callable[[str], bool] | None, max_bytes: int | None, include_directories: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = 0
            cols = {f: [] for f in _MEMBER_ARROW.names}

            def emit(key, idx, path, size, content, error):
                cols["object_key"].append(key)
                cols["member_index"].append(idx)
                cols["path"].append(path)
                cols["size"].append(size)
                cols["content"].append(content)
                cols["error"].append(error)

            for key, content in zip(batch.column("object_key").to_pylist(), batch.column("content").to_pylist()):
                zf = _open(content)
                if zf is None:
                    emit(key, None, None, None, None, "not a readable zip archive")
                    continue
                infos = zf.infolist()
                if max_bytes is not None and sum(i.file_size for i in infos) > max_bytes:
                    emit(key, None, None, None, None, "expanded size over limit")
                    continue
                for idx, info in enumerate(infos):
                    if info.filename.endswith("/") and not include_directories:
                        continue
                    data = None
                    if want_content is not None and want_content(info.filename):
                        try:
                            data = zf.read(info)
                        except Exception:
                            data = None
                    emit(key, idx, info.filename, info.file_size, data, None)
                    held += len(data or b"")
                    if held > FLUSH_BYTES:
                        yield pa.RecordBatch.from_pydict(cols, schema=_MEMBER_ARROW)
                        held = 0
                        for values in cols.values():
                            values.clear()
                if len(cols["object_key"]) >= 256:
                    yield pa.RecordBatch.from_pydict(cols, schema=_MEMBER_ARROW)
                    held = 0
                    for values in cols.values():
                        values.clear()
            yield pa.RecordBatch.from_pydict(cols, schema=_MEMBER_ARROW)
    return run


def expand_archives(archives: DataFrame, want_content: Callable[[str], bool] | None = None,
                    max_expanded_bytes: int | None = None,
                    include_directories: bool = False) -> DataFrame:
    """One row per member plus one error row per unreadable archive
    (``member_index`` null, ``error`` set). Directory entries (names ending
    in '/') are left out unless ``include_directories``.

    ``want_content(path)`` selects members whose bytes are read.
    """
    ship_package(archives.sparkSession)
    src = spread(archives.select("object_key", "content"))
    return src.mapInArrow(_expand_batches(want_content, max_expanded_bytes, include_directories), MEMBER_ROW)


def archive_members(archives: DataFrame, max_expanded_bytes: int | None = DEFAULT_MAX_EXPANDED_BYTES,
                    **kw) -> DataFrame:
    """Members of readable archives: key, job, central-directory index, path, size."""
    m = expand_archives(archives, max_expanded_bytes=max_expanded_bytes, **kw).filter(F.col("error").isNull())
    return m.select("object_key", X.job_of_key("object_key").alias("training_job_id"), "member_index", "path",
                    "size")


def archive_rejects(archives: DataFrame, max_expanded_bytes: int | None = DEFAULT_MAX_EXPANDED_BYTES,
                    **kw) -> DataFrame:
    """Archives that cannot be listed, with the reason."""
    return expand_archives(archives, max_expanded_bytes=max_expanded_bytes, **kw).filter(F.col("error").isNotNull()).select(
        "object_key", F.col("error").alias("reason"))


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = {f: [] for f in _LABEL_ARROW.names}

        def emit(key, name, label, error):
            cols["object_key"].append(key)
            cols["filename"].append(name)
            cols["label"].append(label)
            cols["error"].append(error)

        for key, content in zip(batch.column("object_key").to_pylist(), batch.column("content").to_pylist()):
            zf = _open(content)
            if zf is None:
                emit(key, None, None, "not a readable zip archive")
                continue
            try:
                raw = zf.read(LABEL_FILE)
            except KeyError:
                emit(key, None, None, "labels.json not found")
                continue
            except Exception:
                emit(key, None, None, "labels.json invalid")
                continue
            try:
                doc = json.loads(raw)
            except Exception:
                doc = None
            if not isinstance(doc, dict):
                emit(key, None, None, "labels.json invalid")
                continue
            if not doc:
                # A valid but empty label file: one marker row without a name.
                emit(key, None, None, None)
            for name, label in doc.items():
                emit(key, name, label if isinstance(label, str) else None, None)
        yield pa.RecordBatch.from_pydict(cols, schema=_LABEL_ARROW)


def read_label_files(archives: DataFrame) -> DataFrame:
    """Root ``labels.json`` of every archive: one row per key (the last
    duplicate wins), or one error row per archive without a valid file."""
    ship_package(archives.sparkSession)
    return spread(archives.select("object_key", "content")).mapInArrow(_label_batches, LABEL_ROW)


def archive_labels(archives: DataFrame) -> DataFrame:
    """One row per labelled file name of each archive with a valid root label file."""
    lab = read_label_files(archives).filter(F.col("error").isNull() & F.col("filename").isNotNull())
    return lab.select("object_key", X.job_of_key("object_key").alias("training_job_id"), "filename", "label")


def label_file_rejects(archives: DataFrame) -> DataFrame:
    """Readable archives lacking a valid root label file, with the reason."""
    lab = read_label_files(archives).filter(F.col("error").isNotNull()
                                            & (F.col("error") != "not a readable zip archive"))
    return lab.select("object_key", F.col("error").alias("reason"))


ITEM_ROW = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("decodable", T.BooleanType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

_ITEM_ARROW = pa.schema([("object_key", pa.string()), ("state", pa.string()), ("member_index", pa.int32()),
                         ("path", pa.string()), ("filename", pa.string()), ("label", pa.string()),
                         ("decodable", pa.bool_()), ("height", pa.int32()), ("width", pa.int32()),
                         ("features", pa.list_(pa.float64()))])

ARCHIVE_OK = "ok"
UNREADABLE = "not a readable zip archive"


def labelled_members(content: bytes | None) -> tuple[str, zipfile.ZipFile | None, list[tuple]]:
    """An archive's state ('ok' or why it cannot be used), the open archive, and
    its labelled image members as (index, member, base name, label)."""
    zf = _open(content)
    if zf is None:
        return UNREADABLE, None, []
    try:
        doc = json.loads(zf.read(LABEL_FILE))
    except KeyError:
        return "labels.json not found", zf, []
    except Exception:
        doc = None
    if not isinstance(doc, dict):
        return "labels.json invalid", zf, []
    found = []
    for idx, info in enumerate(zf.infolist()):
        name = info.filename.rsplit("/", 1)[-1]
        if name.endswith(X.IMAGE_SUFFIXES) and name in doc:
            found.append((idx, info, name, doc[name] if isinstance(doc[name], str) else None))
    return ARCHIVE_OK, zf, found


def _item_batches(features: tuple | None, decode: bool = True):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tessera.functions import png
        from tessera.sources.images import pooled_features
        for batch in batches:
            rows = {f: [] for f in _ITEM_ARROW.names}

            def emit(key, state, idx=None, path=None, name=None, label=None, ok=None, h=None, w=None, feats=None):
                for col, v in zip(_ITEM_ARROW.names, (key, state, idx, path, name, label, ok, h, w, feats)):
                    rows[col].append(v)

            for key, content in zip(batch.column("object_key").to_pylist(), batch.column("content").to_pylist()):
                state, zf, members = labelled_members(content)
                emit(key, state)
                for idx, info, name, label in members:
                    if not decode:
                        emit(key, ARCHIVE_OK, idx, info.filename, name, label)
                        continue
                    try:
                        d = png.decode(zf.read(info))
                    except Exception:
                        d = png.Decoded(None, error="unreadable member")
                    feats = None
                    if d.decodable and features is not None:
                        feats = pooled_features(d.pixels, *features).tolist()
                    emit(key, ARCHIVE_OK, idx, info.filename, name, label, d.decodable,
                         d.height if d.decodable else None, d.width if d.decodable else None, feats)
            yield pa.RecordBatch.from_pydict(rows, schema=_ITEM_ARROW)
    return run


def archive_items(archives: DataFrame, features: tuple | None = None,
                  decode: bool = True) -> DataFrame:
    """One pass per archive: its state, and one row per labelled image member.

    The root label file is parsed and each image member whose base name it
    labels is decoded in place; only small facts leave the task (label,
    decodable, size and, with ``features=(size, mean, std)``, the pooled
    image statistics). Every archive gives one row with ``member_index``
    null carrying its ``state`` ('ok' or why it cannot be used). With
    ``decode=False`` members are only listed, never read.
    """
    ship_package(archives.sparkSession)
    src = spread(archives.select("object_key", "content"))
    return src.mapInArrow(_item_batches(features, decode), ITEM_ROW)


ENTRY_ROW = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("is_image", T.BooleanType()),
    T.StructField("ignored", T.BooleanType()),
])

_ENTRY_ARROW = pa.schema([("object_key", pa.string()), ("kind", pa.string()), ("name", pa.string()),
                          ("label", pa.string()), ("is_image", pa.bool_()), ("ignored", pa.bool_())])


def _entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {f: [] for f in _ENTRY_ARROW.names}

        def emit(key, kind, name=None, label=None, is_image=None, ignored=None):
            for col, v in zip(_ENTRY_ARROW.names, (key, kind, name, label, is_image, ignored)):
                rows[col].append(v)

        for key, content in zip(batch.column("object_key").to_pylist(), batch.column("content").to_pylist()):
            zf = _open(content)
            if zf is None:
                continue
            try:
                doc = json.loads(zf.read(LABEL_FILE))
            except Exception:
                doc = None
            if not isinstance(doc, dict):
                continue
            emit(key, "archive")
            for name, label in doc.items():
                emit(key, "label", name, label if isinstance(label, str) else None)
            for info in zf.infolist():
                base = info.filename.rsplit("/", 1)[-1]
                image = not info.filename.endswith("/") and base.endswith(X.IMAGE_SUFFIXES)
                emit(key, "member", base, None, image, not image and info.filename != LABEL_FILE)
        yield pa.RecordBatch.from_pydict(rows, schema=_ENTRY_ARROW)


def label_file_entries(archives: DataFrame) -> DataFrame:
    """For archives with a valid root label file, in one pass: one 'archive'
    row, one 'label' row per key, and one 'member' row per member (base name,
    whether it is an image name, whether it is ignored)."""
    ship_package(archives.sparkSession)
    src = spread(archives.select("object_key", "content"))
    return src.mapInArrow(_entry_batches, ENTRY_ROW)
