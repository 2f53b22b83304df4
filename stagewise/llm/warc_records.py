"""Read and write WARC (ISO 28500) records in a single file, uncompressed or gzip-compressed.

Each record is written as its own gzip member. The member's header stores its length in the extra field ``sl``, which
lets a reader skip the record without decompressing it. Archives without that field can also be read.
"""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with only FEXTRA set: a 12-byte extra field containing the "sl" subfield with 8 bytes of data.
_GZIP_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_UINT32_PAIR = struct.Struct("<II")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")

_HEADER_CHUNK_BYTES = 1 << 10
_BLOCK_CHUNK_BYTES = 1 << 20
_INPUT_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 24


def serialize_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize one record. Control characters in headers are percent-encoded to prevent header injection."""
    fields = [f"{name}: {value}" for name, value in headers] + [
        f"Content-Length: {len(block)}"
    ]
    lines = [
        _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length in its header."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = _UINT32_PAIR.pack(
        len(_GZIP_MEMBER_PREFIX) + len(deflated) + 2 * _UINT32_PAIR.size, len(record)
    )
    return (
        _GZIP_MEMBER_PREFIX
        + lengths
        + deflated
        + _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded head and its raw body."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(body)


class RecordReader:
    """Iterate over the offset and headers of each record in a file. Blocks are decoded lazily.

    Header names are lowercased. In a compressed file, the offset points to the gzip member. Raises
    ``ValueError`` if the file is corrupt or truncated mid-record.
    """

    def __init__(self, file: BinaryIO):
        self._file, self._size = file, file.seek(0, 2)
        file.seek(0)
        self._compressed = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._decoded = b""
        self._unread = 0
        self._inflater = None
        self._member_start = 0
        self._member_end = None
        self._left_in_member = 0

    def __iter__(self) -> Iterator[tuple[int, dict[str, str]]]:
        while self._find_record():
            offset = (
                self._member_start
                if self._compressed
                else self._file.tell() - len(self._decoded)
            )
            headers = self._read_headers()
            self._unread = int(headers["content-length"])
            yield offset, headers
            self._skip_block()

    def block(self) -> bytes:
        """Read the content block of the current record."""
        return b"".join(self._block_parts())

    def _find_record(self) -> bool:
        """Skip the line breaks between records and return whether another record follows."""
        while not (remaining := self._decoded.lstrip(b"\r\n")):
            self._decoded = self._decode(_HEADER_CHUNK_BYTES)
            if not self._decoded:
                return False
        self._decoded = remaining
        return True

    def _read_headers(self) -> dict[str, str]:
        while not (blank_line := _BLANK_LINE.search(self._decoded)):
            chunk = self._decode(max(len(self._decoded), _HEADER_CHUNK_BYTES))
            if not chunk or len(self._decoded) > _MAX_HEADER_BYTES:
                raise ValueError("the headers of a record do not end")
            self._decoded += chunk
        head, self._decoded = (
            self._decoded[: blank_line.start()].decode(errors="replace"),
            self._decoded[blank_line.end() :],
        )
        version, *lines = re.sub(r"\r?\n[ \t]+", " ", head).split("\n")
        headers: dict[str, str] = {}
        for name, _, value in (line.partition(":") for line in lines):
            name, value = name.lower(), value.strip(" \t\r")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError("a record lacks its version line or its length")
        return headers

    def _block_parts(self) -> Iterator[bytes]:
        while self._unread:
            self._decoded = self._decoded or self._decode(
                min(self._unread, _BLOCK_CHUNK_BYTES)
            )
            if not self._decoded:
                raise ValueError("the file ends inside a record")
            chunk, self._decoded = (
                self._decoded[: self._unread],
                self._decoded[self._unread :],
            )
            self._unread -= len(chunk)
            yield chunk

    def _skip_block(self) -> None:
        """Seek past the block if its end offset is known; otherwise decompress and discard it."""
        undecoded_bytes = self._unread - len(self._decoded)
        end_offset = None
        if undecoded_bytes > 0 and not self._compressed:
            end_offset = self._file.tell() + undecoded_bytes
        elif undecoded_bytes > 0 and self._left_in_member == undecoded_bytes + len(
            b"\r\n\r\n"
        ):
            end_offset = self._member_end
        if end_offset is not None and end_offset <= self._size:
            self._file.seek(end_offset)
            self._decoded, self._unread, self._inflater = b"", 0, None
        for _ in self._block_parts():
            pass

    def _decode(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` of uncompressed content. The result is empty only at EOF."""
        if not self._compressed:
            return self._file.read(max_bytes)
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _INPUT_CHUNK_BYTES
            )
            try:
                content = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged ({error})") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not content:
                raise ValueError("the file ends inside a gzip member")
            if content:
                self._left_in_member -= len(content)
                return content
        return b""

    def _open_member(self) -> bool:
        self._member_start, self._member_end = self._file.tell(), None
        header = self._file.read(len(_GZIP_MEMBER_PREFIX) + _UINT32_PAIR.size)
        self._file.seek(self._member_start)
        if (
            header[:4] == _GZIP_MEMBER_PREFIX[:4]
            and header[10 : -_UINT32_PAIR.size] == _GZIP_MEMBER_PREFIX[10:]
        ):
            member_length, self._left_in_member = _UINT32_PAIR.unpack_from(
                header, len(_GZIP_MEMBER_PREFIX)
            )
            self._member_end = (
                self._member_start + member_length
                if member_length > len(header)
                else None
            )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
