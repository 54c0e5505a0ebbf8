"""Archive jobs on archives built in the test, checked against plain zipfile reads."""

import io
import zipfile

import pytest

from tessera.operators import datasets as D
from tessera.sources import archives as A
from tessera.functions import png

import numpy as np

KEY = "tenants/acme/training-jobs/training-000000000001/input/upload.zip"
BAD = "tenants/acme/training-jobs/training-000000000002/input/upload.zip"
NOLABEL = "tenants/acme/training-jobs/training-000000000003/input/upload.zip"


def _zip(members: dict[str, bytes], dirs=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for d in dirs:
            zf.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    img = png.encode_png(np.full((4, 5, 3), 90, np.uint8))
    # Made-up archive contents: a duplicate base name in two folders, upper-case
    # and foreign extensions, junk, a nested label file and a repeated label key.
    labels = b'{"a.png": "real", "b.jpg": "fake", "c.jpeg": "Real", "a.JPG": "real", "gone.png": "fake", "b.jpg": "real"}'
    good = _zip({"labels.json": labels, "x/a.png": img, "y/a.png": img, "b.jpg": b"truncated", "c.jpeg": img,
                 "a.JPG": img, "d.gif": img, "e.png": img, "__MACOSX/._a.png": b"junk", "sub/labels.json": b"{}"},
                dirs=["x/"])
    nolabel = _zip({"sub/labels.json": b'{"a.png": "real"}', "a.png": img})
    rows = [(KEY, len(good), good), (BAD, 9, b"not a zip"), (NOLABEL, len(nolabel), nolabel)]
    return spark.createDataFrame(rows, "object_key string, size long, content binary")


def test_members(archives):
    rows = {(r.object_key, r.member_index): r for r in A.archive_members(archives).collect()}
    good = [k for k in rows if k[0] == KEY]
    assert len(good) == 10 and (KEY, 0) not in rows  # index 0 is the directory entry
    assert all(k[0] != BAD for k in rows)
    assert rows[(KEY, 1)].path == "labels.json" and rows[(KEY, 1)].training_job_id == "training-000000000001"
    assert {r[0] for r in A.archive_rejects(archives).collect()} == {BAD}


def test_labels_last_duplicate_wins_and_missing_file_reported(archives):
    lab = {(r.object_key, r.filename): r.label for r in A.archive_labels(archives).collect()}
    assert lab[(KEY, "b.jpg")] == "real" and lab[(KEY, "c.jpeg")] == "Real"
    assert len([k for k in lab if k[0] == KEY]) == 5
    assert {r.object_key: r.reason for r in A.label_file_rejects(archives).collect()} == {
        NOLABEL: "labels.json not found"}


def test_labelled_images(archives):
    got = sorted((r.path, r.label) for r in D.labelled_images(archives).collect())
    assert got == [("b.jpg", "real"), ("c.jpeg", "Real"), ("x/a.png", "real"), ("y/a.png", "real")]


def test_label_file_issues(archives):
    r = D.label_file_issues(archives).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.n_labels, r.n_unmatched_labels, r.n_unlabelled_images, r.n_other_labels, r.n_ignored_members,
            r.n_repeated_names) == (5, 2, 2, 1, 4, 1)
