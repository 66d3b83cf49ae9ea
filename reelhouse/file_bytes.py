"""File utilities for distributed CRC-32 checksums, compression detection and decompression."""

import io
import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The CRC-32 generator polynomial and x^8, both bit-reflected (x^0 is the most significant bit).
_GENERATOR, _ONE_BYTE = 0xEDB88320, 1 << 23

# Magic byte patterns for each compression format.
_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "bz2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
_LONGEST_SIGNATURE, _BLOCK_BYTES = 10, 1 << 22


class CorruptStreamError(ValueError):
    """Raised when a compressed stream is truncated or malformed."""


def compute_crc32(file: pa.NativeFile) -> int:
    """Compute the CRC-32 of an entire file, reading it in blocks."""
    crc, size = 0, file.size()
    for offset in range(0, size, _BLOCK_BYTES):
        crc = zlib.crc32(file.read_at(min(_BLOCK_BYTES, size - offset), offset), crc)
    return crc


def compute_partial_crc32(data: bytes, n_trailing_bytes: int) -> int:
    """Compute a byte range's partial CRC-32. XOR the results of all ranges to get the file's CRC-32.

    The checksum is linear, and each byte after the range multiplies the range's CRC by x^8.
    """
    crc, factor = zlib.crc32(data), _ONE_BYTE
    while n_trailing_bytes:
        n_trailing_bytes, is_odd = divmod(n_trailing_bytes, 2)
        crc = _gf2_multiply(crc, factor) if is_odd else crc
        factor = _gf2_multiply(factor, factor)
    return crc


def detect_compression(file: pa.NativeFile) -> str | None:
    """Detect the compression format from a file's magic bytes, ignoring the file name."""
    header = file.read_at(_LONGEST_SIGNATURE, 0)
    return next(
        (name for name, pattern in _SIGNATURES.items() if re.match(pattern, header)),
        None,
    )


def iter_decompressed_blocks(file: pa.NativeFile, block_bytes: int) -> Iterator[bytes]:
    """Yield decompressed blocks of ``block_bytes`` bytes. Only the last block may be shorter."""
    compression = detect_compression(file)
    try:
        with pa.CompressedInputStream(_StorageReader(file), compression) as stream:
            while block := stream.read(block_bytes):
                yield block
    except OSError as error:
        raise CorruptStreamError(str(error)) from error


class _StorageReader(io.RawIOBase):
    """Reader that distinguishes storage errors, which a task retry may resolve, from corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        file.seek(0)

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise RuntimeError(
                "storage failed while a compressed file was read"
            ) from error


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 generator polynomial."""
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = (right >> 1) ^ _GENERATOR * (right & 1)
    return product
