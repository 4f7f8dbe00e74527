"""Archived CSV pulls kept as whole files in a text column."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from panelcraft.sources.tables import RAW_COLUMNS

RECORDS_PER_BATCH = 10_000


def load_archived_pulls(files: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row for each record of each CSV file in ``files`` (file_id, content), in the raw columns.

    Columns are found by the file's own header; of a column's ``aliases`` the
    first one present counts. Empty and missing fields are NULL, text stays as
    it is, lone carriage returns included; empty lines and a byte order mark
    are skipped. A NULL or empty file has no records.
    """
    names = ["file_id", *RAW_COLUMNS]

    def parse(batches):
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                text, mark = _readable(content.as_py() or "")
                records = filter(None, csv.reader(io.StringIO(text, newline="\n")))
                header = next(records, [])
                found = [next((header.index(a) for a in aliases.get(c, (c,)) if a in header), len(header)) for c in RAW_COLUMNS]
                rows = []
                for record in records:
                    record = [field.replace(mark, "\r") for field in record] if mark else record
                    rows.append([record[i] or None if i < min(len(record), len(header)) else None for i in found])
                    if len(rows) == RECORDS_PER_BATCH:
                        yield _batch(file_id, rows, names)
                        rows = []
                if rows:
                    yield _batch(file_id, rows, names)

    text = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    parsed = files.select("file_id", "content").mapInArrow(parse, f"file_id bigint, {text}")
    return parsed.selectExpr("file_id", "try_cast(year AS int) AS year", *RAW_COLUMNS[1:])


def _readable(text: str) -> tuple[str, str]:
    """The text without its byte order mark, and the mark that stands for carriage returns within lines, if any.

    The CSV reader takes a lone carriage return for a damaged line end.
    """
    text = text.removeprefix("\ufeff")
    if not re.search(r"\r(?!\n)", text):
        return text, ""
    # Private characters have no meaning of their own; the first one that the file lacks is free.
    mark = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
    return re.sub(r"\r(?!\n)", mark, text), mark


def _batch(file_id: int, rows: list[list[str | None]], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array([file_id] * len(rows), pa.int64()), *[pa.array(c, pa.string()) for c in zip(*rows)]]
    return pa.record_batch(columns, names)
