"""Messy uploads field by field, against a reader that goes from character to character."""

from __future__ import annotations

import random

import pytest

from wayfare.plans.cleaning_jobs import scan_csv_tolerant_rows
from wayfare.sources.upload_fields import upload_fields
from wayfare.sources.uploads import DELIMITERS, NA_TOKENS, infer_text_types


def split_by_hand(text, delimiters):
    """Records as (fields, delimiters seen); white space alone is skipped."""
    out, fields, seen, field, raw, i, quoted = [], [], "", "", "", 0, False
    text += "" if text.endswith("\n") else "\n"
    while i < len(text):
        c = text[i]
        raw += c
        if quoted:
            if text[i:i + 2] == '""':
                field, i, raw = field + '"', i + 1, raw + '"'
            elif c == '"':
                quoted = False
            else:
                field += c
        elif c == '"' and raw[-2:-1] in ("", *delimiters):
            quoted = True
        elif c in delimiters:
            fields, seen, field = fields + [field], seen + c, ""
        elif c == "\n":
            if raw.strip():
                out.append((fields + [field.removesuffix("\r")], seen))
            fields, seen, field, raw = [], "", "", ""
        else:
            field += c
        i += 1
    return out


def by_hand(upload_id, content):
    if not content:
        return []
    try:
        text = content.decode().removeprefix("﻿")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    first = split_by_hand(text, DELIMITERS)
    if not first:
        return []
    counts = [first[0][1].count(d) for d in DELIMITERS]
    delimiter = [DELIMITERS[counts.index(max(counts))]] if max(counts) else []
    (header, _), *rows = split_by_hand(text, delimiter)
    kept = [fields for fields, _ in rows if len(fields) <= len(header)]
    return [(upload_id, n, i + 1, name, None if i >= len(f) or f[i] in NA_TOKENS else f[i])
            for n, f in enumerate(kept, 1) for i, name in enumerate(header)]


@pytest.fixture(scope="module")
def contents():
    """Made up for the test: all delimiters, quotes, line ends and encodings, in any order."""
    rnd = random.Random(9)
    known = [None, b"", b" \n\r\n", b"a,b\n", b"\xef\xbb\xbfa;b\r\n1;2", b'"a,b";c\n"x\r\ny";"say ""hi"""\n1;2;\n;\n',
             b"one\n1\n\n 2 \nNA\n", b"a\tb\n\t\n1", "n,é\n1,ü\n".encode("latin-1"), b"a,a\n1,2,\n3\n"]
    for _ in range(200):
        d = rnd.choice(",;\t|")
        value = lambda: rnd.choice(["x", "", "NA", " y ", "é", f'"{d}"', '"a\nb"', '"q""q"', '""', "12"])
        lines = [d.join(f"c{i}" for i in range(3))] + [d.join(value() for _ in range(rnd.choice([1, 2, 3, 3, 3, 4]))) for _ in range(6)]
        known.append((rnd.choice(["\n", "\r\n"]).join(lines)).encode(rnd.choice(["utf-8", "latin-1"])))
    return known


def test_every_field_equals_the_reader_by_character(spark, contents):
    files = spark.createDataFrame([(i, bytearray(c) if c is not None else None) for i, c in enumerate(contents)],
                                  "upload_id bigint, content binary")
    got = sorted(map(tuple, upload_fields(files, DELIMITERS, NA_TOKENS).collect()), key=lambda r: r[:3])
    assert got == [row for i, c in enumerate(contents) for row in by_hand(i, c)]


def test_given_uploads_are_read_whole(spark, odd):
    files = spark.read.parquet(f"{odd}/upload_files.parquet").collect()
    got = sorted(map(tuple, scan_csv_tolerant_rows(spark, odd).collect()), key=lambda r: r[:3])
    assert len(got) > 100 and got == sorted((row for r in files for row in by_hand(r["upload_id"], r["content"] and bytes(r["content"]))),
                                            key=lambda r: r[:3])


def test_whole_numbers_too_long_for_a_bigint_stay_text(spark):
    df = infer_text_types(spark.createDataFrame([("1" * 24, "7"), ("2", "8")], "long string, short string"))
    assert [r[0] for r in df.collect()] == ["1" * 24, "2"] and dict(df.dtypes)["short"] == "bigint"
