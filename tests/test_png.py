import struct
import zlib

import numpy as np

from tessera.functions import png


def _png(pixels: np.ndarray, ctype: int, filt: int = 0) -> bytes:
    h, w = pixels.shape[:2]
    rows = pixels.reshape(h, -1)
    raw = b"".join(bytes([filt]) + _filter(rows, y, filt, pixels.shape[2] if pixels.ndim == 3 else 1)
                   for y in range(h))

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)
    return (png.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _filter(rows, y, filt, bpp):
    line = rows[y].astype(np.int32)
    prev = rows[y - 1].astype(np.int32) if y > 0 else np.zeros_like(line)
    left = np.concatenate([np.zeros(bpp, np.int32), line[:-bpp]])
    upleft = np.concatenate([np.zeros(bpp, np.int32), prev[:-bpp]])
    if filt == 0:
        out = line
    elif filt == 1:
        out = line - left
    elif filt == 2:
        out = line - prev
    elif filt == 3:
        out = line - ((left + prev) >> 1)
    else:
        p = left + prev - upleft
        pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - upleft)
        pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
        out = line - pred
    return (out & 0xFF).astype(np.uint8).tobytes()


def test_every_filter_round_trips():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, (7, 9, 3), dtype=np.uint8)
    for f in range(5):
        d = png.decode(_png(img, 2, f))
        assert d.decodable and d.format == "PNG" and (d.pixels == img).all()


def test_grey_and_rgba_channels():
    grey = np.arange(12, dtype=np.uint8).reshape(3, 4, 1)
    d = png.decode(_png(grey, 0))
    assert d.channels == 1 and (png.to_rgb(d.pixels)[:, :, 2] == grey[:, :, 0]).all()
    rgba = np.full((2, 2, 4), 200, dtype=np.uint8)
    d = png.decode(_png(rgba, 6))
    assert d.channels == 4 and png.to_rgb(d.pixels).shape == (2, 2, 3)


def test_incomplete_and_foreign_bytes_are_not_decodable():
    data = _png(np.zeros((4, 4, 3), np.uint8), 2)
    assert not png.decode(data[:-20]).decodable
    assert not png.decode(data[:40]).decodable
    assert not png.decode(b"not an image").decodable
    assert not png.decode(b"").decodable
    assert png.decode(b"not an image").format is None


def test_encoder_round_trip():
    img = np.arange(5 * 7 * 3, dtype=np.uint8).reshape(5, 7, 3)
    assert (png.decode(png.encode_png(img)).pixels == img).all()


class StandInImage:
    """Takes the place of an installed codec: every file is a 2 x 3 image in the mode its last byte names."""

    modes = {b"L": (2, 3), b"R": (2, 3, 3), b"C": (2, 3, 4)}

    def __init__(self, file):
        self.kind, self.info = file.read()[-1:], {}
        if self.kind not in self.modes:
            raise OSError("image file is truncated")
        self.mode = {b"L": "L", b"R": "RGB", b"C": "CMYK"}[self.kind]

    open = classmethod(lambda cls, file: cls(file))

    def __enter__(self):
        return self

    def __exit__(self, *_):
        pass

    def convert(self, mode):
        assert mode == "RGB"
        return np.full((2, 3, 3), 9, np.uint8)

    def __array__(self, dtype=None, copy=None):
        return np.full(self.modes[self.kind], 7, np.uint8)


def test_an_installed_codec_decodes_first(monkeypatch):
    monkeypatch.setattr(png, "installed_codec", lambda: StandInImage)
    jpeg = b"\xff\xd8\xff made up "  # not a real image
    found = [png.decode(jpeg + kind) for kind in (b"L", b"R", b"C")]
    assert all(d.decodable and d.format == "JPEG" for d in found)
    assert [(d.pixels.shape, d.channels, int(d.pixels.max())) for d in found] == [
        ((2, 3, 1), 1, 7), ((2, 3, 3), 3, 7), ((2, 3, 3), 3, 9)]
    assert not png.decode(jpeg).decodable
    whole = _png(np.zeros((4, 4, 3), np.uint8), 2)
    assert png.decode(whole + b"R").decodable and not png.decode(whole[:-20] + b"R").decodable
