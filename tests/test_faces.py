import numpy as np

from tessera.functions import png
from tessera.operators import faces


def bright_region():
    """A made-up detector for the test: one box around pixels brighter than 200."""
    def detect(rgb):
        ys, xs = np.nonzero(rgb.mean(axis=2) > 200)
        if len(xs) == 0:
            return []
        return [(xs.min(), ys.min(), xs.max() + 1, ys.max() + 1, 0.9)]
    return detect


def test_detect_faces_feeds_crop_rectangles(spark):
    img = np.zeros((10, 12, 3), np.uint8)
    img[2:5, 3:9] = 255
    rows = [("job", "a.png", png.encode_png(img)), ("job", "dark.png", png.encode_png(np.zeros((4, 4, 3), np.uint8))),
            ("job", "bad.png", b"not an image")]
    images = spark.createDataFrame(rows, "training_job_id string, filename string, content binary")
    det = faces.detect_faces(images, bright_region)
    got = {r.filename: r for r in det.collect()}
    assert set(got) == {"a.png", "dark.png"}
    assert (got["a.png"].image_height, got["a.png"].image_width) == (10, 12)
    rect = {r.filename: r for r in faces.crop_rectangles(det).collect()}
    a = rect["a.png"]
    assert (a.outcome, a.left, a.top, a.right, a.bottom) == ("CROP", 3, 2, 9, 5)
    assert rect["dark.png"].outcome == "NO_FACE"
