"""Jobs without reference SQL, checked by brute force or exact round trips."""

import hashlib
import io
import json
import math
import zipfile

import numpy as np
import pytest

from tessera.functions import png
from tessera.plans import models
from tessera.sources.tables import read_table

SUFFIXES = (".jpg", ".png", ".jpeg")


@pytest.fixture(scope="module")
def objects(spark, sf001):
    return {r.object_key: bytes(r.content) for r in read_table(spark, sf001, "input_objects").collect()}


def _requests(spark, root):
    out = []
    for r in read_table(spark, root, "outbox").collect():
        if r.type != "inference-request":
            continue
        try:
            p = json.loads(r.payload)
        except Exception:
            p = None
        key = p.get("input_key") if isinstance(p, dict) else None
        out.append((r, key if isinstance(key, str) else None))
    return out


def test_score_requests_envelopes(spark, sf001, objects):
    env = {r.outbox_id: r for r in models.score_requests(spark, sf001).collect()}
    reqs = _requests(spark, sf001)
    assert set(env) == {r.outbox_id for r, _ in reqs}
    served = {r.model_name for r in read_table(spark, sf001, "model_weights").where("layer = 'hidden'").collect()}
    for r, key in reqs:
        e = env[r.outbox_id]
        ok_input = key is not None and key in objects and png.decode(objects[key]).decodable
        if not ok_input or r.model_id not in served:
            assert e.status == "FAILED" and e.result is None and e.error_msg
            continue
        assert e.status == "SUCCESS" and e.error_msg is None
        l0, l1 = e.result.logits
        p = e.result.probabilities
        assert math.isclose(sum(p), 1.0, rel_tol=1e-9)
        assert e.result.label == ("FAKE" if l1 > l0 else "REAL")
        assert e.filename == key.rsplit("/", 1)[-1] and e.model_name == r.model_id


def test_encoded_crops_round_trip(spark, sf001):
    archives = {r.object_key: zipfile.ZipFile(io.BytesIO(bytes(r.content)))
                for r in read_table(spark, sf001, "archives").collect() if _is_zip(r.content)}
    from tessera.operators.crops import encode_crops
    rows = encode_crops(read_table(spark, sf001, "archives"), read_table(spark, sf001, "face_detections")).collect()
    assert rows
    for r in rows[:60]:
        src = png.decode(archives[r.object_key].read(r.path)).pixels
        if r.left is not None:
            src = src[r.top:r.bottom, r.left:r.right]
        got = png.decode(bytes(r.encoded))
        assert r.format == "PNG" and (got.pixels == src).all()
        assert r.key.endswith("/cropped/" + r.label + "/" + r.path.rsplit("/", 1)[-1])


def _is_zip(data):
    try:
        zipfile.ZipFile(io.BytesIO(bytes(data)))
        return True
    except Exception:
        return False
