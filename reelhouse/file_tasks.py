"""Executor-side file operations: list, read, write and move files, with one row per file.

Spark's file index runs on the driver, skips names that start with ``_`` or ``.``, and fails on
colons. These functions use PyArrow on the executors instead and treat every path literally. Any of
them may run twice for the same rows, for example when a task is retried after executor loss.
"""

import contextlib
import itertools
import os
import posixpath
import re
import stat
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pa_csv
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext, cloudpickle

from reelhouse import file_bytes

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
TEMP_FILE_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "sequence": pa.int32(),
        "draft": pa.string(),
        "n_bytes": pa.int64(),
        "n_rows": pa.int64(),
        "crc32": pa.int64(),
    }
)
RANGE_COUNT_COLUMNS = (
    "n_quotes",
    "n_if_outside",
    "first_if_outside",
    "n_if_inside",
    "first_if_inside",
)

# Splits of a large file carry a precomputed ``is_altered`` flag. A small file is a single split
# and is verified against its ``expected_crc32`` on read.
SPLIT_COLUMNS = ("start", "end", "first_record", "expected_crc32", "is_altered")

# The most data that a single Spark or Arrow row can reliably hold.
MAX_SPLIT_BYTES = 1 << 30

_ROWS_PER_BATCH = 2000
_RECORDS_PER_BATCH = 20_000
_BYTES_PER_BATCH = 1 << 22
_WRITE_BUFFER, _BLOCK_BYTES = 1 << 13, 1 << 20
_URI_PATTERN = re.compile(r"([\w+.-]+:(?://[^/]*)?)?(/.*)", re.DOTALL)

# Local file names may contain bytes that aren't valid UTF-8. In a URI, each such byte is escaped as
# a private-use character. If a name already contains one of these, it is escaped byte by byte.
_SURROGATE_TO_PLACEHOLDER = {0xDC00 + byte: 0x10FE00 + byte for byte in range(128, 256)}
_PLACEHOLDER_TO_SURROGATE = {
    placeholder: surrogate
    for surrogate, placeholder in _SURROGATE_TO_PLACEHOLDER.items()
}
_URI_ESCAPE_TABLE = _SURROGATE_TO_PLACEHOLDER | {
    code: "".join(chr(0x10FE00 + byte) for byte in chr(code).encode())
    for code in _PLACEHOLDER_TO_SURROGATE
}


class PathStatus(NamedTuple):
    """Metadata for a path. Size and modification time are only set for files."""

    path: str
    n_bytes: int | None = None
    arrived_at: int | None = None
    is_folder: bool = False


class _FileSplit(NamedTuple):
    """The result of reading one file split."""

    first_record: int
    content: bytes | None
    is_stale: bool = False


class FileSystemClient:
    """Per-task file system client for URIs such as ``file:/a`` or ``s3a://b/c``."""

    def __init__(self):
        self._roots = {
            "file:": (LocalFileSystem(), ""),
            "file://": (LocalFileSystem(), ""),
        }
        self._folders_made = set()

    def entry(self, uri: str) -> PathStatus:
        fs, path = self._locate(uri)
        if isinstance(fs, LocalFileSystem):
            return _get_local_status(uri, _encode_local_path(path))
        return _get_remote_status(uri, fs.get_file_info(path))

    def entries(self, folder: str) -> Iterator[PathStatus]:
        """List a directory. Local listings are streamed and skip symlinks to directories."""
        (fs, path), folder = self._locate(folder), folder.rstrip("/")
        if not isinstance(fs, LocalFileSystem):
            file_infos = fs.get_file_info(FileSelector(path, allow_not_found=True))
            yield from (
                _get_remote_status(f"{folder}/{info.base_name}", info)
                for info in file_infos
            )
            return
        with contextlib.suppress(FileNotFoundError), os.scandir(
            _encode_local_path(path)
        ) as dir_entries:
            for entry in dir_entries:
                if not (entry.is_symlink() and entry.is_dir()):
                    name = entry.name.decode(errors="surrogateescape").translate(
                        _URI_ESCAPE_TABLE
                    )
                    yield _get_local_status(f"{folder}/{name}", entry.path)

    def open(self, uri: str) -> pa.NativeFile:
        fs, path = self._locate(uri)
        if isinstance(fs, LocalFileSystem):
            return pa.OSFile(_encode_local_path(path))
        return fs.open_input_file(path)

    def holds(self, uri: str, n_bytes: int, crc32: int | None) -> bool:
        """Return whether the file exists with the expected size and, if given, checksum."""
        if self.entry(uri).n_bytes != n_bytes:
            return False
        with self.open(uri) as file:
            return crc32 is None or file_bytes.compute_crc32(file) == crc32

    def create(self, uri: str) -> BinaryIO | pa.NativeFile:
        fs, path = self._with_parent(uri)
        if isinstance(fs, LocalFileSystem):
            return open(path, "wb", buffering=_WRITE_BUFFER)
        return fs.open_output_stream(path, compression=None)

    def move(self, source: str, target: str) -> None:
        fs, path = self._with_parent(target)
        rename = os.replace if isinstance(fs, LocalFileSystem) else fs.move
        rename(self._locate(source)[1], path)

    def remove(self, uri: str) -> None:
        fs, path = self._locate(uri)
        with contextlib.suppress(FileNotFoundError):
            fs.delete_file(path)

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        if uri.startswith("file:/") and not uri.startswith("file://"):
            return self._roots["file:"][0], uri.removeprefix("file:")
        root, path = _URI_PATTERN.fullmatch(uri).groups("file:")
        if root not in self._roots:
            fs, base_path = FileSystem.from_uri(re.sub("^s3a:", "s3:", root) + "/")
            self._roots[root] = fs, base_path.rstrip("/")
        fs, base_path = self._roots[root]
        return fs, base_path + path

    def _with_parent(self, uri: str) -> tuple[FileSystem, str]:
        fs, path = self._locate(uri)
        if (parent := uri.rpartition("/")[0]) not in self._folders_made:
            fs.create_dir(posixpath.dirname(path))
            self._folders_made.add(parent)
        return fs, path


def describe(batches: Batches) -> Batches:
    """Return an ``ENTRY_SCHEMA`` row for each ``path``. The size is null unless it is a file."""
    client = FileSystemClient()
    return _to_record_batches(
        (client.entry(path)._asdict() for (path,) in _rows(batches, "path")),
        ENTRY_SCHEMA,
    )


def walk(batches: Batches, skips: Callable[[str], bool], budget: int) -> Batches:
    """Recursively list the files under each ``path`` as ``ENTRY_SCHEMA`` rows.

    Subdirectories matching ``skips`` are excluded. After ``budget`` entries, any unvisited
    directories are returned instead, so they can be distributed across other tasks.
    """
    client = FileSystemClient()
    pending_dirs = [path for (path,) in _rows(batches, "path")]

    def iter_entries() -> Iterator[PathStatus]:
        n_seen = 0
        while pending_dirs and n_seen < budget:
            for entry in client.entries(pending_dirs.pop()):
                n_seen += 1
                if entry.n_bytes is not None:
                    yield entry
                elif entry.is_folder and not skips(entry.path):
                    pending_dirs.append(entry.path)
        yield from (PathStatus(path, is_folder=True) for path in pending_dirs)

    return _to_record_batches(map(PathStatus._asdict, iter_entries()), ENTRY_SCHEMA)


def count_ranges(batches: Batches) -> Batches:
    """Add ``RANGE_COUNT_COLUMNS`` for the byte range from ``start`` to ``end`` of each ``path``.

    Whether a range starts inside or outside quotes depends on all preceding ranges, so the record
    count and first record offset are computed for both cases. The columns are null for compressed
    files. The range's partial checksum, ``crc32_share``, is computed in the same pass.
    """

    def count_records(file: pa.NativeFile, start: int, data: bytes) -> list[int | None]:
        if file_bytes.detect_compression(file):
            return [None] * len(RANGE_COUNT_COLUMNS)
        prev_block = file.read_at(1, start - 1) if start else b"\n"
        n_quotes = 0
        n_records = [0, 0]
        first_offsets = [None, None]
        for offset in range(0, len(data), _BLOCK_BYTES):
            block = prev_block[-1:] + data[offset : offset + _BLOCK_BYTES]
            starts, parities, n_block_quotes = _find_line_starts(block)
            for initial_parity in (0, 1):
                record_starts = starts[parities == (initial_parity + n_quotes) % 2]
                if len(record_starts) and not n_records[initial_parity]:
                    first_offsets[initial_parity] = (
                        start + offset + int(record_starts[0])
                    )
                n_records[initial_parity] += len(record_starts)
            prev_block = block
            n_quotes = n_quotes + n_block_quotes
        return [
            n_quotes,
            n_records[0],
            first_offsets[0],
            n_records[1],
            first_offsets[1],
        ]

    return _measure_ranges(batches, RANGE_COUNT_COLUMNS, count_records)


def checksum_ranges(batches: Batches) -> Batches:
    """Add ``crc32_share``, the partial checksum of bytes ``start`` to ``end`` of each ``path``."""
    return _measure_ranges(batches, (), lambda file, start, data: ())


def read_pieces(batches: Batches, piece_bytes: int, in_blocks: bool = False) -> Batches:
    """Read each split (``SPLIT_COLUMNS``) of a ``path`` into ``content``, with the header first.

    The content is null if the file is unreadable or ``is_stale``: missing, no longer ``n_bytes``
    long, or not matching its recorded checksum. A compressed file is a single input split but may
    produce several output rows, as may any split read with ``in_blocks``.
    """
    client = FileSystemClient()

    def read_split(path: str, n_bytes: int, *split: int | None) -> Iterator[_FileSplit]:
        start, end, first_record, crc32, is_altered = split
        try:
            with client.open(path) as source_file:
                is_stale = is_altered or source_file.size() != n_bytes
                is_small = not is_stale and n_bytes <= piece_bytes
                file = (
                    pa.BufferReader(source_file.read_at(n_bytes, 0))
                    if is_small
                    else source_file
                )
                if is_stale or (
                    crc32 is not None and file_bytes.compute_crc32(file) != crc32
                ):
                    yield _FileSplit(first_record, None, is_stale=True)
                elif start == 0 and file_bytes.detect_compression(file):
                    yield from _iter_decompressed_splits(file, piece_bytes)
                elif end - start > MAX_SPLIT_BYTES:
                    yield _FileSplit(first_record, None)
                elif in_blocks:
                    yield from _iter_record_blocks(file, start, end, first_record)
                else:
                    text = _read_header(file, start) + file.read_at(end - start, start)
                    yield _FileSplit(first_record, text)
        except (FileNotFoundError, PermissionError) as error:
            yield _FileSplit(first_record, None, isinstance(error, FileNotFoundError))

    for batch in batches:
        splits = enumerate(_rows([batch], "path", "n_bytes", *SPLIT_COLUMNS))
        for split_batch in _batch_splits(
            (i, result) for i, split in splits for result in read_split(*split)
        ):
            row_indices, first_records, contents, stale_flags = zip(
                *split_batch, strict=True
            )
            output = batch.drop_columns(list(SPLIT_COLUMNS)).take(list(row_indices))
            output = output.append_column(
                "first_record", pa.array(first_records, pa.int64())
            )
            output = output.append_column("content", pa.array(contents, pa.binary()))
            yield output.append_column("is_stale", pa.array(stale_flags))


def read_records(
    batches: Batches,
    names: Sequence[str],
    header: bytes,
    keep: Sequence[str],
    piece_bytes: int,
) -> Batches:
    """Parse splits of files written by this library into ``keep``, ``record_no`` and ``names``.

    Small files are parsed together, so the per-file cost is little more than opening the file.
    Parsing needs several times the input size in memory, so large splits are streamed in blocks.
    """
    for batch in read_pieces(batches, piece_bytes, in_blocks=True):
        bodies = []
        for path, text in _rows([batch], "path", "content"):
            if text is None or not text.startswith(header) or not text.endswith(b"\n"):
                raise ValueError(f"{path} is missing, has changed or has other columns")
            bodies.append(text[len(header) :])
        text = b"".join([header, *bodies])
        starts, parities, _ = _find_line_starts(text)
        starts = starts[parities == 0] + 1
        byte_bounds = np.cumsum([len(header), *map(len, bodies)])
        record_bounds = np.searchsorted(starts, byte_bounds)
        split_indices = np.repeat(np.arange(len(batch)), np.diff(record_bounds))
        record_offsets = batch["first_record"].to_numpy() - (
            record_bounds[:-1] - record_bounds[0]
        )
        record_numbers = np.arange(len(split_indices)) + record_offsets[split_indices]
        columns = [
            *batch.select(keep).take(split_indices).columns,
            record_numbers,
            *_parse_csv(text, names),
        ]
        yield from pa.table(columns, [*keep, "record_no", *names]).to_batches(
            _RECORDS_PER_BATCH
        )


def write_named(
    batches: Batches, folder: str | None, drafts: str, written: pa.Schema
) -> Batches:
    """Write each ``text`` to its ``file_name`` under ``folder``.

    Rows with a null name are appended to the previous file. Each file is written to the temporary
    directory ``drafts`` and moved into place once complete. If ``folder`` is None, it stays in
    ``drafts`` at the relative path given by ``draft``.

    Returns one row per file, with the other columns of its first input row, ``n_bytes``, ``crc32``
    and ``n_appended``, the number of rows after the first.
    """
    # A directory per attempt isolates retries and avoids contention on a shared directory.
    client = FileSystemClient()
    attempt_id = uuid.uuid4().hex

    def iter_chunks() -> Iterator[tuple[int, dict | None, memoryview, int]]:
        file_number = 0
        for batch in filter(len, batches):
            offsets, data = _get_string_buffers(batch["text"])
            file_starts = np.flatnonzero(batch["file_name"].is_valid())
            bounds = [0, *file_starts.tolist(), len(batch)]
            first_rows = [
                None,
                *batch.drop_columns("text").take(file_starts).to_pylist(),
            ]
            for first_row, (start, end) in zip(first_rows, itertools.pairwise(bounds)):
                file_number += first_row is not None
                if start < end:
                    yield file_number, first_row, data[
                        offsets[start] : offsets[end]
                    ], end - start

    def write_file(file_number: int, chunks: Iterable[tuple]) -> dict:
        temp_name = f"{attempt_id}/{file_number}"
        metadata = {"draft": temp_name, "n_bytes": 0, "n_appended": -1, "crc32": 0}
        with client.create(f"{drafts}/{temp_name}") as output:
            for _, first_row, text, n_rows in chunks:
                metadata |= first_row or {}
                metadata["n_bytes"] += output.write(text)
                metadata["n_appended"] += n_rows
                metadata["crc32"] = zlib.crc32(text, metadata["crc32"])
        if folder is not None:
            client.move(f"{drafts}/{temp_name}", f"{folder}/{metadata['file_name']}")
        return metadata

    chunks_by_file = itertools.groupby(iter_chunks(), key=lambda chunk: chunk[0])
    return _to_record_batches(itertools.starmap(write_file, chunks_by_file), written)


def write_drafts(
    batches: Batches, drafts: str, header: str, rows_per_file: int
) -> Batches:
    """Write a partition's ``line`` values to uniquely named temporary files.

    Returns one ``TEMP_FILE_SCHEMA`` row per file. A null line doesn't count as a row, but still
    produces a file for an otherwise empty partition.
    """
    client = FileSystemClient()
    partition_id = TaskContext.get().partitionId()

    def iter_chunks() -> Iterator[tuple[int, pa.Array]]:
        n_processed = 0
        for batch in batches:
            lines = batch["line"]
            while len(lines):
                sequence, n_in_file = divmod(n_processed, rows_per_file)
                chunk = lines[: rows_per_file - n_in_file]
                lines = lines[rows_per_file - n_in_file :]
                n_processed += len(chunk)
                yield sequence, chunk

    def write_file(sequence: int, chunks: Iterable[tuple[int, pa.Array]]) -> dict:
        attempt_id, n_rows = uuid.uuid4().hex, 0
        temp_name = f"{attempt_id[:2]}/{attempt_id}"
        with client.create(f"{drafts}/{temp_name}") as output:
            n_bytes, crc32 = output.write(header.encode()), zlib.crc32(header.encode())
            for _, lines in chunks:
                offsets, data = _get_string_buffers(lines)
                text = data[offsets[0] : offsets[-1]]
                n_bytes, crc32 = n_bytes + output.write(text), zlib.crc32(text, crc32)
                n_rows += len(lines) - lines.null_count
        return dict(
            zip(
                TEMP_FILE_SCHEMA.names,
                (partition_id, sequence, temp_name, n_bytes, n_rows, crc32),
                strict=True,
            )
        )

    chunks_by_file = itertools.groupby(iter_chunks(), key=lambda chunk: chunk[0])
    return _to_record_batches(
        itertools.starmap(write_file, chunks_by_file), TEMP_FILE_SCHEMA
    )


def switch(batches: Batches, folder: str, drafts: str, header: str) -> Batches:
    """Idempotently move each temporary file (``draft``) to its ``file_name`` in ``folder``.

    A row with a null ``draft`` marks an obsolete file. It is deleted if the current run wrote it
    (``is_own``), and otherwise replaced with a header-only file.
    """
    client = FileSystemClient()
    for batch in batches:
        operations = _rows([batch], "file_name", "draft", "n_bytes", "crc32", "is_own")
        for name, temp_name, n_bytes, crc32, is_from_current_run in operations:
            source = f"{drafts}/{temp_name or uuid.uuid4().hex}"
            target = f"{folder}/{name}"
            if is_from_current_run:
                client.remove(target)
            elif temp_name is None:
                with client.create(source) as output:
                    output.write(header.encode())
                client.move(source, target)
            else:
                _move_idempotently(client, source, target, n_bytes, crc32)
        yield batch


def commit_temp_files(batches: Batches, folder: str, drafts: str) -> Batches:
    """Idempotently move each temporary file (``draft``) to its ``file_name`` in ``folder``."""
    client = FileSystemClient()
    for batch in batches:
        for name, temp_name, *size_and_checksum in _rows(
            [batch], "file_name", "draft", "n_bytes", "crc32"
        ):
            _move_idempotently(
                client, f"{drafts}/{temp_name}", f"{folder}/{name}", *size_and_checksum
            )
        yield batch


def _move_idempotently(
    files: FileSystemClient, draft: str, target: str, n_bytes: int, crc32: int | None
) -> None:
    """Move a temporary file to ``target``, succeeding if it has already been moved.

    The move is attempted before any checks so that concurrent task attempts are safe. If the source
    is missing, the checksum distinguishes a completed move from an older file of the same size.
    """
    try:
        files.move(draft, target)
    except OSError as error:
        if files.entry(draft).n_bytes is not None:
            raise
        if not files.holds(target, n_bytes, crc32):
            message = f"the draft of {target} is lost; write the rows again"
            raise FileNotFoundError(message) from error


def _iter_record_blocks(
    file: pa.NativeFile, start: int, end: int, first_record: int
) -> Iterator[_FileSplit]:
    """Stream a split as small record-aligned blocks, each prefixed with the file's header."""
    header, buffer = _read_header(file, start), b""
    while end - start > (read_size := max(_BLOCK_BYTES, len(buffer))):
        buffer = buffer + file.read_at(read_size, start)
        start = start + read_size
        starts, parities, _ = _find_line_starts(b"\n" + buffer)
        starts = starts[parities == 0][0 if header else 1 :]
        if len(starts) > 1:
            yield _FileSplit(first_record, header + buffer[: starts[-1]])
            header = header or buffer[: starts[0]]
            buffer = buffer[starts[-1] :]
            first_record = first_record + len(starts) - 1
    yield _FileSplit(
        first_record, b"".join([header, buffer, file.read_at(end - start, start)])
    )


def _iter_decompressed_splits(
    file: pa.NativeFile, piece_bytes: int
) -> Iterator[_FileSplit]:
    """Stream a compressed file, yielding the same splits as its uncompressed equivalent."""
    buffered_blocks = []
    header = b""
    first_record = 1
    n_records = 0
    parity = 0
    try:
        for block in file_bytes.iter_decompressed_blocks(file, piece_bytes):
            starts, parities, n_quotes = _find_line_starts(
                (buffered_blocks[-1][-1:] if buffered_blocks else b"\n") + block
            )
            starts, parity = starts[parities == parity], (parity + n_quotes) % 2
            if n_records and len(starts):
                text = b"".join([*buffered_blocks, block[: starts[0]]])
                yield _FileSplit(first_record, header + text)
                header = header or _read_header(pa.BufferReader(text), len(text))
                buffered_blocks, first_record, block = [], n_records, block[starts[0] :]
            buffered_blocks.append(block)
            n_records += len(starts)
            if len(buffered_blocks) * piece_bytes > MAX_SPLIT_BYTES:
                raise file_bytes.CorruptStreamError("a record has no end")
        yield _FileSplit(first_record, b"".join([header, *buffered_blocks]))
    except file_bytes.CorruptStreamError:
        yield _FileSplit(first_record, None)


def _measure_ranges(
    batches: Batches, names: Sequence[str], measure: Callable[..., Sequence[int | None]]
) -> Batches:
    """Add the results of ``measure`` and ``crc32_share`` for each range; null for stale files."""
    client = FileSystemClient()

    def compute_stats(
        path: str, n_bytes: int, start: int, end: int
    ) -> list[int | None]:
        with contextlib.suppress(FileNotFoundError, PermissionError), client.open(
            path
        ) as file:
            if file.size() == n_bytes:
                data = file.read_at(end - start, start)
                return [
                    *measure(file, start, data),
                    file_bytes.compute_partial_crc32(data, n_bytes - end),
                ]
        return [None] * (len(names) + 1)

    for batch in batches:
        rows = list(
            itertools.starmap(
                compute_stats, _rows([batch], "path", "n_bytes", "start", "end")
            )
        )
        for index, name in enumerate([*names, "crc32_share"]):
            batch = batch.append_column(
                name, pa.array([row[index] for row in rows], pa.int64())
            )
        yield batch


def _batch_splits(
    indexed_splits: Iterable[tuple[int, _FileSplit]],
) -> Iterator[list[tuple]]:
    """Group indexed splits into batches, flushing once a batch reaches ``_BYTES_PER_BATCH``."""
    batch, n_bytes = [], 0
    for row_index, split in indexed_splits:
        batch.append((row_index, *split))
        if (n_bytes := n_bytes + len(split.content or b"")) >= _BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _rows(batches: Batches, *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names), strict=True)


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _encode_local_path(path: str) -> bytes:
    return path.translate(_PLACEHOLDER_TO_SURROGATE).encode(errors="surrogateescape")


def _get_local_status(uri: str, name: bytes) -> PathStatus:
    try:
        status = os.stat(name)
    except (FileNotFoundError, NotADirectoryError):
        return PathStatus(uri)
    if stat.S_ISREG(status.st_mode):
        return PathStatus(uri, status.st_size, status.st_mtime_ns // 1000)
    return PathStatus(uri, is_folder=stat.S_ISDIR(status.st_mode))


def _get_remote_status(uri: str, info: FileInfo) -> PathStatus:
    if info.is_file:
        return PathStatus(uri, info.size, info.mtime_ns // 1000)
    return PathStatus(uri, is_folder=info.type == FileType.Directory)


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Return the offsets and data buffer of an Arrow string array without copying the data."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return bounds, memoryview(data or b"")


def _parse_csv(text: bytes, names: Sequence[str]) -> list[pa.ChunkedArray]:
    """Parse well-formed CSV with a header into string columns. Empty fields become null.

    On long inputs, Arrow's parser misses delimiters that follow a NUL. As a workaround, NUL is
    temporarily replaced with 0xFF, which never occurs in UTF-8.
    """
    binary_types = dict.fromkeys(names, pa.binary())
    columns = pa_csv.read_csv(
        pa.py_buffer(text.replace(b"\0", b"\xff")),
        pa_csv.ReadOptions(use_threads=False, block_size=len(text) + 1),
        pa_csv.ParseOptions(newlines_in_values=True),
        pa_csv.ConvertOptions(
            column_types=binary_types, null_values=[""], strings_can_be_null=True
        ),
    ).columns
    if b"\0" in text:
        columns = [pc.replace_substring(column, b"\xff", b"\0") for column in columns]
    return [column.cast(pa.string()) for column in columns]


def _find_line_starts(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Find the non-empty lines in ``text[1:]``.

    Returns their start offsets, the parity of the quote count before each, and the total number of
    quotes.
    """
    data = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero(data[:-1] == ord("\n"))
    quotes = np.flatnonzero(data[1:] == ord('"'))
    starts = starts[~np.isin(data[1:][starts], list(b"\r\n"))]
    return starts, np.searchsorted(quotes, starts) % 2, len(quotes)


def _read_header(file: pa.NativeFile, max_bytes: int) -> bytes:
    """Read the bytes before the file's second record, up to ``max_bytes``."""
    read_size = 1 << 12
    while max_bytes:
        text = file.read_at(min(read_size, max_bytes), 0)
        starts, parities, _ = _find_line_starts(b"\n" + text)
        record_starts = starts[parities == 0]
        if len(record_starts) > 1 or read_size >= max_bytes:
            return text[: record_starts[1]] if len(record_starts) > 1 else text
        read_size *= 16
    return b""
