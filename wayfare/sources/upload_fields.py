"""Every field of uploaded delimited files, whatever their delimiter, encoding and line lengths."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks

travels_with_tasks(__name__)

QUOTED = r'"((?:[^"]++|"")*+)"'
FIELDS = "upload_id bigint, row_no bigint, column_no int, column_name string, value string"


def decode(content: bytes) -> str:
    """UTF-8 without its byte order mark if all bytes allow it, else Latin-1."""
    try:
        return content.decode("utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def records(text: str, delimiters: str) -> Iterator[tuple[list[str], str]]:
    """The fields of each record that isn't white space alone, with the delimiters between them.

    A field that begins with a quote runs to the closing one, over delimiters and line
    breaks; an unclosed one is ordinary text. Records end with LF or CRLF.
    """
    stop = re.escape(delimiters)
    field = re.compile(rf"(?:{QUOTED})?([^{stop}\n]*)([{stop}\n]|\Z)")
    at, start, fields, between = 0, 0, [], []
    while at < len(text) or fields:
        found = field.match(text, at)
        quoted, plain, end = found.groups()
        at = found.end()
        last = end in ("\n", "")
        if end == "\n":
            plain = plain.removesuffix("\r")
        fields.append((quoted or "").replace('""', '"') + plain)
        if not last:
            between.append(end)
            continue
        if text[start:at].strip():
            yield fields, "".join(between)
        start, fields, between = at, [], []


def find_delimiter(text: str, delimiters: list[str]) -> str:
    """The delimiter that the header has most of outside quotes, the first of equal ones; empty if it has none."""
    _, between = next(records(text, "".join(delimiters)), ([], ""))
    best = max(delimiters, key=between.count)
    return best if best in between else ""


def upload_fields(files: DataFrame, delimiters: list[str], missing: list[str]) -> DataFrame:
    """One row per kept record and header column of each file: ``upload_id, row_no, column_no, column_name, value``.

    ``files`` holds a file's bytes per row (``upload_id, content``); null or empty ones give no
    rows. The first record is the header. Records with more fields than it are left out, even if the
    extra ones are empty; missing fields are null, like the texts in ``missing``. One task
    reads a file from start to end, since quotes decide where its records part.
    """
    absent = frozenset(missing)

    def cells(upload_id: int, content: bytes) -> Iterator[tuple]:
        text = decode(content)
        rows = records(text, find_delimiter(text, delimiters))
        header, _ = next(rows, ([], ""))
        kept = (fields for fields, _ in rows if len(fields) <= len(header))
        for row_no, fields in enumerate(kept, 1):
            for i, name in enumerate(header):
                value = fields[i] if i < len(fields) else None
                yield upload_id, row_no, i + 1, name, None if value in absent else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
        names = ["upload_id", "row_no", "column_no", "column_name", "value"]
        for batch in batches:
            found = chain.from_iterable(cells(i.as_py(), c.as_py()) for i, c in zip(*batch.columns))
            while part := list(islice(found, 20_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    # Files differ in size, so they are dealt out anew.
    held = files.filter(F.length("content") > 0).select(F.col("upload_id").cast("bigint"), "content")
    return held.repartition("upload_id").mapInArrow(run, FIELDS)


def header_widths(files: DataFrame, delimiters: list[str]) -> DataFrame:
    """``files`` with ``columns_in``, the number of header fields; those without a header are left out."""
    def width(content: bytes) -> int:
        text = decode(content)
        return len(next(records(text, find_delimiter(text, delimiters)), ([], ""))[0])

    counted = F.arrow_udf(lambda contents: pa.array([width(c.as_py()) for c in contents], pa.int32()), "int")
    return files.filter(F.length("content") > 0).withColumn("columns_in", counted("content")).filter("columns_in > 0")
