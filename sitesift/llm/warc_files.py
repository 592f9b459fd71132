"""Source and sink for WARC 1.1 archives. Files are read and written directly on executors."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.scaling import materialize_table
from sitesift.session import get_shuffle_partitions
from sitesift.sources.files import HadoopFileSystem, get_arrow_file_system

# Maps WARC header fields to the output columns they are copied to.
_HEADER_COLUMNS = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-date": "date",
    "warc-refers-to": "refers_to",
}
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, "
    "concurrent_to array<string>, http_head string, fields string, payload binary, "
    "payload_bytes long, payload_digest string, problem string"
)
_HTTP_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_LONGEST_LINE = 1 << 24
_LONGEST_BLOCK = (1 << 31) - 1
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_GZIP_LEVEL, _GZIP_MAGIC = 4, b"\x1f\x8b\x08"
_RECORD_START = re.compile(_GZIP_MAGIC + rb"|\nWARC/1\.")
_LONGEST_START = 8


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the format used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(header: dict[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    encoded_header = (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(encoded_header + block + b"\r\n\r\n", _GZIP_LEVEL, wbits=31)


def write_archives(
    df: DataFrame,
    to_records: Callable[..., bytes],
    output_dir: str,
    target_file_bytes: int,
) -> DataFrame:
    """Write ``to_records(**row)`` for each row, and return the files' ``path`` and ``n_bytes``.

    Output rolls over to a new file after reaching ``target_file_bytes``. The returned DataFrame
    is the manifest of valid files: each task attempt writes unique file names, so retries never
    overwrite data, and orphaned files from failed attempts are not listed.
    """
    output_uri = HadoopFileSystem(df.sparkSession, output_dir).qualified(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_arrow_file_system(output_uri)
        chunks = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        members = (to_records(**row) for chunk in chunks for row in chunk.to_pylist())
        for first_member in members:
            fs.create_dir(base_path)
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            n_bytes = 0
            with fs.open_output_stream(
                f"{base_path}/_{file_name}", None, 1 << 20
            ) as file:
                for member in chain([first_member], members):
                    if (n_bytes := n_bytes + file.write(member)) >= target_file_bytes:
                        break
            fs.move(f"{base_path}/_{file_name}", f"{base_path}/{file_name}")
            yield pa.record_batch(
                {"path": [f"{output_uri}/{file_name}"], "n_bytes": [n_bytes]}
            )

    return materialize_table(
        df.mapInArrow(write_partition, "path string, n_bytes long")
    )


def read_records(files: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped archives listed in ``files.path``, returning one row per record.

    The main header fields become columns. An HTTP block is split into ``http_head`` and
    ``payload``, and an ``application/warc-fields`` block is returned as text in ``fields``.
    ``payload_bytes`` and ``payload_digest`` are computed even if ``include_payloads`` is False.
    ``problem`` flags a mismatch with the declared digest. A corrupt section of a file, or a record
    of 2 GB or more, produces one row with only ``problem`` set, and reading resumes at the next
    gzip member or ``WARC/`` line. Files are streamed, and null or duplicate paths are skipped.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in _read_file_records(path):
                rows.append(record if include_payloads else record | {"payload": None})
                if (
                    n_bytes := n_bytes + 512 + record.get("payload_bytes", 0)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = files.select("path").where(col("path").isNotNull()).distinct()
    return paths.repartition(get_shuffle_partitions(files.sparkSession)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _read_file_records(uri: str) -> Iterator[dict]:
    fs, path = get_arrow_file_system(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
        offset, is_recovering = 0, False
        while offset is not None:
            file.seek(offset)
            is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            file.seek(offset)
            gzip_reader = _GzipMemberReader(file) if is_gzip else None
            stream = (
                io.BufferedReader(gzip_reader, _BUFFER_BYTES) if gzip_reader else file
            )
            try:
                while header := _read_header(stream):
                    offset = file.tell() - 2
                    yield _parse_record(
                        header, _read_block(stream, int(dict(header)["content-length"]))
                    )
                    offset, is_recovering = file.tell() - 1, False
                return
            except (ValueError, KeyError, EOFError, zlib.error) as error:
                if not is_recovering:
                    yield {"problem": f"{uri} is damaged: {error}"}
                offset = _find_next_record_offset(
                    file, 1 + (gzip_reader.start if gzip_reader else offset)
                )
                is_recovering = True


class _GzipMemberReader(io.RawIOBase):
    """Decompress concatenated gzip members. ``start`` is the file offset of the current member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = zlib.decompressobj(31)
        self._unread = b""
        self.start = file.tell()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            compressed = self._unread or self._file.read(_INFLATE_BYTES)
            if self._member.eof:
                if not compressed:
                    return 0
                self._member, self.start = zlib.decompressobj(
                    31
                ), self._file.tell() - len(compressed)
            content = self._member.decompress(compressed, len(buffer))
            self._unread = self._member.unused_data or self._member.unconsumed_tail
            if not (compressed or content or self._member.eof):
                raise EOFError("the last gzip member is cut short")
        buffer[: len(content)] = content
        return len(content)


def _find_next_record_offset(file: BinaryIO, offset: int) -> int | None:
    """Find the next possible start of a gzip member or plain record at or after ``offset``."""
    while True:
        file.seek(offset)
        if match := _RECORD_START.search(
            chunk := file.read(_INFLATE_BYTES + _LONGEST_START)
        ):
            return offset + match.start()
        if len(chunk) <= _INFLATE_BYTES:
            return None
        offset += _INFLATE_BYTES


def _read_block(stream: BinaryIO, length: int) -> bytes:
    if not 0 <= length <= _LONGEST_BLOCK:
        raise ValueError(f"a record claims {length} bytes")
    if len(block := stream.read(length)) < length:
        raise EOFError("the last record is cut short")
    if stream.read(1).strip():
        raise ValueError("a record does not end where it claims to")
    return block


def _read_header(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read the next record's header fields with lowercased names. Return an empty list at EOF."""
    lines = iter(lambda: stream.readline(_LONGEST_LINE).decode(errors="replace"), "")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return []
    if not version.startswith("WARC/"):
        raise ValueError("a record does not start with its version")
    header = [("version", version.strip())]
    for line in lines:
        if not line.strip():
            return header
        if line[0] in " \t":
            header[-1] = (header[-1][0], f"{header[-1][1]} {line.strip()}".strip())
        else:
            name, _, value = line.partition(":")
            header.append((name.lower(), value.strip()))
    raise EOFError("the last header is cut short")


def _parse_record(header: list[tuple[str, str]], block: bytes) -> dict:
    header_fields = dict(header)
    record = {
        column: header_fields.get(name) for name, column in _HEADER_COLUMNS.items()
    }
    record["concurrent_to"] = [
        value for name, value in header if name == "warc-concurrent-to"
    ]
    content_type = header_fields.get("content-type", "")
    payload = block
    if content_type.startswith("application/http"):
        http_head, payload = [*_HTTP_HEADER_END_RE.split(block, maxsplit=1), b""][:2]
        record["http_head"] = http_head.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        return record | {"fields": block.decode(errors="replace")}
    if record["record_type"] == "revisit" or (
        record["record_type"] == "request" and not payload
    ):
        return record
    digest = payload_digest(payload)
    algorithm, _, expected_digest = header_fields.get(
        "warc-payload-digest", ""
    ).partition(":")
    if (
        algorithm == "sha1"
        and len(expected_digest) == len(digest)
        and expected_digest.upper() != digest
    ):
        record["problem"] = "the payload differs from its stated digest"
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
