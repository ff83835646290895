"""Encode and decode WARC 1.1 records. Each is a separate gzip member, allowing random access by offset."""

import uuid
import zlib
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class Record(NamedTuple):
    page_id: int | None
    record_type: str
    refers_to: int | None
    digest: str
    payload: bytes


def encode(record: Record, url: str | None, date: str) -> bytes:
    """Encode a record as a gzip member. Revisit records keep the HTTP header but omit the payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(record.payload)}"
    is_revisit = record.record_type == REVISIT
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else record.payload)
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{record.digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(record.refers_to, record.digest) if is_revisit else None
        ),
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def decode(member: bytes) -> Record:
    """Decode a gzip member into a record, raising ``ValueError`` if it is truncated or corrupt."""
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("damaged WARC record: wrong version or length")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    payload = body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]
    return Record(
        page_id,
        fields["WARC-Type"],
        refers_to,
        fields["WARC-Payload-Digest"].split(":")[1],
        payload,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
