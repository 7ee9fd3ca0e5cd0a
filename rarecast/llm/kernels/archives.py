"""Split WARC files into records."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa

BATCH_BYTES = 4 << 20
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\ncontent-length:[ \t]*(\d+)")


class TolerantGzipReader(io.RawIOBase):
    """A gzip reader that treats truncation as end of file. Any other corruption raises an error."""

    def __init__(self, content: bytes):
        # Strip a trailing partial magic number, which gzip would treat as corruption, not truncation.
        self._members = gzip.GzipFile(
            fileobj=io.BytesIO(content.removesuffix(GZIP_MAGIC[:1]))
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._members.readinto1(buffer)
        except EOFError:
            return 0


def iter_records(content: bytes) -> Iterator[bytes]:
    """Yield each record as its header plus Content-Length bytes, without inspecting the body."""
    is_gzipped = content.startswith(GZIP_MAGIC)
    stream = (
        io.BufferedReader(TolerantGzipReader(content))
        if is_gzipped
        else io.BytesIO(content)
    )
    header_lines = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header = b"".join([*header_lines, line])
            header_lines = []
            length_match = CONTENT_LENGTH_PATTERN.search(header)
            yield b"".join(
                [
                    header,
                    *_read_block(stream, int(length_match[1]) if length_match else 0),
                ]
            )
    if header_lines:
        yield b"".join(header_lines)


def _read_block(stream: io.BufferedIOBase, length: int) -> Iterator[bytes]:
    """Read up to ``length`` bytes in chunks, so a bad Content-Length cannot over-allocate memory."""
    while chunk := stream.read(min(length, BATCH_BYTES)):
        length -= len(chunk)
        yield chunk


def iter_record_batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (content for batch in files for content in batch["content"]):
        for record in iter_records(content.as_py()):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch({"record": buffer})
