"""Decode PNG and JPEG bytes to 8-bit samples.

Runs inside Spark tasks, one image at a time. Pixels are decoded by Pillow where
it is installed; otherwise PNG by NumPy and zlib, and of a JPEG only the size and
channel count are read, from the frame header. A PNG is decodable only when it is
complete: signature, a valid IHDR, every chunk with a matching CRC, all image
data, and a final IEND chunk.
"""

from __future__ import annotations

import functools
import io
import struct
import zlib
from dataclasses import dataclass

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type.
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 passes: (x start, y start, x step, y step).
_ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


@dataclass
class Decoded:
    format: str | None
    height: int | None = None
    width: int | None = None
    channels: int | None = None
    pixels: np.ndarray | None = None  # uint8, shape (height, width, channels)
    error: str | None = None

    @property
    def decodable(self) -> bool:
        return self.error is None and self.pixels is not None


def sniff_format(data: bytes | None) -> str | None:
    if not data:
        return None
    if data.startswith(PNG_SIGNATURE):
        return "PNG"
    if data.startswith(b"\xff\xd8\xff"):
        return "JPEG"
    return None


def _unfilter(raw: np.ndarray, height: int, rowbytes: int, bpp: int) -> np.ndarray:
    """Undo PNG per-row filters; ``raw`` holds height * (1 + rowbytes) bytes.

    A pixel needs its left, upper and upper-left neighbours, so all pixels of one
    diagonal are computed together, whatever filters their rows use."""
    rows = raw.reshape(height, rowbytes + 1)
    kinds = rows[:, 0]
    if (kinds > 4).any():
        raise ValueError("bad filter type")
    if not kinds.any():
        return rows[:, 1:].copy()
    width = -(-rowbytes // bpp)
    data = np.zeros((height, width * bpp), np.int16)
    data[:, :rowbytes] = rows[:, 1:]
    data = data.reshape(height, width, bpp)
    out = np.zeros((height + 1, width + 1, bpp), np.int16)  # a border of zeros above and to the left
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        paeth = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [0, left, up, (left + up) >> 1, paeth])
        out[y + 1, x + 1] = (data[y, x] + guess) & 0xFF
    return out[1:, 1:].reshape(height, width * bpp)[:, :rowbytes].astype(np.uint8)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unpacked rows to (h, w, channels) samples scaled to 8 bits."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        wide = rows[:, : width * channels * 2].reshape(h, width * channels, 2)
        return wide[:, :, 0].reshape(h, width, channels)
    bits = np.unpackbits(rows, axis=1)
    vals = bits[:, : width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    v = (vals * weights).sum(axis=2)
    return v.reshape(h, width, 1).astype(np.uint16)


def decode_png(data: bytes) -> Decoded:
    try:
        return _decode_png(data)
    except Exception as exc:
        return Decoded("PNG", error=f"{type(exc).__name__}: {exc}")


def _chunks(data: bytes) -> tuple[tuple, list[bytes], np.ndarray | None, bytes | None]:
    """Header fields, image data, palette and transparency of a complete PNG."""
    pos = len(PNG_SIGNATURE)
    ihdr = None
    idat = []
    palette = None
    trns = None
    ended = False
    while pos < len(data):
        if pos + 8 > len(data):
            raise ValueError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc) != 4:
            raise ValueError("truncated chunk")
        if struct.unpack(">I", crc)[0] != zlib.crc32(ctype + body) & 0xFFFFFFFF:
            raise ValueError("bad CRC")
        pos += 12 + length
        if ctype == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"tRNS":
            trns = body
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
    if ihdr is None:
        raise ValueError("missing IHDR")
    if not ended:
        raise ValueError("missing IEND")
    return ihdr, idat, palette, trns


def _decode_png(data: bytes) -> Decoded:
    ihdr, idat, palette, trns = _chunks(data)
    width, height, depth, ctype, comp, filt, interlace = ihdr
    if width == 0 or height == 0 or ctype not in _PNG_CHANNELS or comp != 0 or filt != 0:
        raise ValueError("bad IHDR")
    allowed = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
    if depth not in allowed[ctype]:
        raise ValueError("bad bit depth")
    channels = _PNG_CHANNELS[ctype]
    inflater = zlib.decompressobj()
    raw = inflater.decompress(b"".join(idat))
    if not inflater.eof:
        raise ValueError("incomplete image data")
    raw = np.frombuffer(raw, dtype=np.uint8)
    bits_pp = channels * depth
    bpp = max(1, bits_pp // 8)

    def rowbytes(w: int) -> int:
        return (w * bits_pp + 7) // 8

    if interlace == 0:
        need = height * (rowbytes(width) + 1)
        if raw.size != need:
            raise ValueError("image data size mismatch")
        samples = _samples(_unfilter(raw, height, rowbytes(width), bpp), width, channels, depth)
    elif interlace == 1:
        samples = np.zeros((height, width, channels), dtype=np.uint16)
        offset = 0
        for x0, y0, dx, dy in _ADAM7:
            pw = (width - x0 + dx - 1) // dx if width > x0 else 0
            ph = (height - y0 + dy - 1) // dy if height > y0 else 0
            if pw == 0 or ph == 0:
                continue
            n = ph * (rowbytes(pw) + 1)
            part = raw[offset:offset + n]
            if part.size != n:
                raise ValueError("image data size mismatch")
            offset += n
            samples[y0::dy, x0::dx] = _samples(_unfilter(part, ph, rowbytes(pw), bpp), pw, channels, depth)
        if offset != raw.size:
            raise ValueError("image data size mismatch")
    else:
        raise ValueError("bad interlace method")

    if ctype == 3:
        if palette is None:
            raise ValueError("missing palette")
        idx = samples[:, :, 0].astype(np.int64)
        if idx.max(initial=0) >= len(palette):
            raise ValueError("palette index out of range")
        rgb = palette[idx]
        if trns is not None:
            alpha = np.full(len(palette), 255, dtype=np.uint8)
            t = np.frombuffer(trns, dtype=np.uint8)[: len(palette)]
            alpha[: len(t)] = t
            pixels = np.concatenate([rgb, alpha[idx][:, :, None]], axis=2)
        else:
            pixels = rgb
    else:
        if depth < 8:
            scale = 255 // ((1 << depth) - 1)
            samples = samples * scale
        pixels = samples.astype(np.uint8)
    return Decoded("PNG", height, width, pixels.shape[2], np.ascontiguousarray(pixels, dtype=np.uint8))


_SOF_MARKERS = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}


def probe_jpeg(data: bytes) -> Decoded:
    """Frame size and components of a JPEG, when its marker structure is complete.

    Pixels are not decoded here; that takes an installed codec.
    """
    try:
        pos = 2
        height = width = channels = None
        while pos + 4 <= len(data):
            if data[pos] != 0xFF:
                raise ValueError("bad marker")
            marker = data[pos + 1]
            if marker == 0xD9:
                break
            if marker in (0x01,) or 0xD0 <= marker <= 0xD7:
                pos += 2
                continue
            seg_len = struct.unpack(">H", data[pos + 2:pos + 4])[0]
            if marker in _SOF_MARKERS:
                _, height, width, channels = struct.unpack(">BHHB", data[pos + 4:pos + 10])
            if marker == 0xDA:
                pos += 2 + seg_len
                while pos + 1 < len(data) and not (data[pos] == 0xFF and data[pos + 1] not in (0x00,)
                                                   and not 0xD0 <= data[pos + 1] <= 0xD7):
                    pos += 1
                continue
            pos += 2 + seg_len
        if not data.rstrip(b"\x00").endswith(b"\xff\xd9") or height is None:
            raise ValueError("incomplete JPEG")
        return Decoded("JPEG", height, width, channels, None, error="JPEG pixel decoding is not available")
    except Exception as exc:
        return Decoded("JPEG", error=f"{type(exc).__name__}: {exc}")


@functools.cache
def installed_codec():
    """Pillow's Image module, or None."""
    try:
        from PIL import Image
    except ImportError:
        return None
    return Image


def _decode_installed(data: bytes, fmt: str, codec) -> Decoded:
    try:
        if fmt == "PNG":
            _chunks(data)  # the codec itself lets some damaged files pass
        with codec.open(io.BytesIO(data)) as image:
            if image.mode.startswith("I"):  # 16-bit grey
                pixels = (np.asarray(image) >> 8).astype(np.uint8)
            elif image.mode in ("L", "LA", "RGB", "RGBA"):
                pixels = np.array(image, np.uint8)
            elif image.mode == "1":
                pixels = np.array(image.convert("L"), np.uint8)
            else:
                clear = image.mode == "P" and "transparency" in image.info
                pixels = np.array(image.convert("RGBA" if clear else "RGB"), np.uint8)
        pixels = pixels.reshape(*pixels.shape[:2], -1)
        return Decoded(fmt, *pixels.shape, pixels)
    except Exception as exc:
        return Decoded(fmt, error=f"{type(exc).__name__}: {exc}")


def decode(data: bytes | None) -> Decoded:
    """Decode image bytes, detecting the format from the content."""
    fmt = sniff_format(data)
    codec = installed_codec()
    if fmt and codec:
        return _decode_installed(data, fmt, codec)
    if fmt == "PNG":
        return decode_png(data)
    if fmt == "JPEG":
        return probe_jpeg(data)
    return Decoded(None, error="not a PNG or JPEG image")


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Grey copies to three channels; alpha is dropped, not blended."""
    c = pixels.shape[2]
    if c == 1:
        return np.repeat(pixels, 3, axis=2)
    if c == 2:
        return np.repeat(pixels[:, :, :1], 3, axis=2)
    return pixels[:, :, :3]


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode (h, w, c) uint8 samples as a PNG (filter 0), used for staged crops."""
    h, w, c = pixels.shape
    ctype = {1: 0, 2: 4, 3: 2, 4: 6}[c]
    raw = np.concatenate([np.zeros((h, 1), dtype=np.uint8), pixels.reshape(h, w * c)], axis=1).tobytes()

    def chunk(t: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)
    return (PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
