"""Python helpers for web-archive bytes, run inside Arrow-batched UDFs on executors.

Spark has no gzip or ZIP codec for column values and no byte-level search on BINARY, so these
steps live here: decompressing one gzip member, splitting a WARC response record into its body,
and reading the rows of a zipped event export. The module registers itself to be pickled by value, so executors need
no installed copy of the package.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.rows import map_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATOR = b"\r\n\r\n"


def gunzip_member(data: bytes | None) -> bytes | None:
    """The content of exactly one complete gzip member, or None if it is not one."""
    if data is None or len(data) == 0:
        return None
    d = zlib.decompressobj(wbits=31)
    try:
        out = d.decompress(bytes(data)) + d.flush()
    except zlib.error:
        return None
    if not d.eof or d.unused_data:
        return None
    return out


def record_body(record: bytes | None) -> bytes | None:
    """Bytes after the second CRLF CRLF (archive headers, then HTTP headers); empty if the
    record has fewer than two separators."""
    if record is None:
        return None
    record = bytes(record)
    first = record.find(_SEPARATOR)
    if first < 0:
        return b""
    second = record.find(_SEPARATOR, first + len(_SEPARATOR))
    if second < 0:
        return b""
    return record[second + len(_SEPARATOR):]


@F.arrow_udf(T.BinaryType())
def gunzip(data: pa.Array) -> pa.Array:
    return map_values(gunzip_member, data, pa.binary())


# Marked so that a filter on the result doesn't decompress everything a second time.
gunzip = gunzip.asNondeterministic()


PAGE_TYPE = T.StructType(
    [T.StructField("html", T.StringType()), T.StructField("html_bytes", T.LongType())]
)


def _page_of(record):
    body = record_body(record)
    if body is None:
        return {"html": None, "html_bytes": None}
    return {"html": body.decode("utf-8", errors="replace"), "html_bytes": len(body)}


@F.arrow_udf(PAGE_TYPE)
def record_page(records: pa.Array) -> pa.Array:
    return map_values(_page_of, records, pa.struct([("html", pa.string()), ("html_bytes", pa.int64())]))


# ---------------------------------------------------------------- zipped event exports

EXPORT_ROWS = "file string, row_no long, fields array<string>, error string"
ROWS_PER_BATCH = 10_000


def _first_member(content: bytes) -> str:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return b"".join(map(archive.read, archive.namelist()[:1])).decode("utf-8", errors="replace")


def export_reader(limit: int | None = None):
    """For ``mapInArrow`` over (file, content): numbered rows of tab-separated fields, in batches.

    An archive that can't be read, or not to its end, gives a single row with its error.
    """

    def tables(content: bytes | None) -> Iterator[tuple[list, list, str | None]]:
        try:
            lines = io.StringIO(_first_member(content or b""), newline="")
        except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError) as error:
            yield [None], [None], f"{type(error).__name__}: {error}"
            return
        csv.field_size_limit(1 << 31)  # fields may be longer than the reader's default allows
        numbered = enumerate(islice(csv.reader(lines, delimiter="\t"), limit or None))
        while part := list(islice(numbered, ROWS_PER_BATCH)):
            yield *map(list, zip(*part)), None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                for numbers, fields, error in tables(content.as_py()):
                    n = len(numbers)
                    columns = [
                        pa.array([file] * n, pa.string()),
                        pa.array(numbers, pa.int64()),
                        pa.array(fields, pa.list_(pa.string())),
                        pa.array([error] * n, pa.string()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "row_no", "fields", "error"])

    return read
