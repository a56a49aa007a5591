"""Rows of spreadsheet workbooks (.xlsx) held in a binary column, read where the files are.

A workbook is a zip archive of XML parts: its sheets refer to texts that they share.
Each file is unpacked by the task that has it, and only its rows travel on. A file
that is broken anywhere gives no rows at all, so that half a file never looks whole.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, functions as F

BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, ValueError, IndexError, NotImplementedError,
          OSError, RuntimeError)
CELL = re.compile(r"([A-Z]*)(\d*)")


def column_number(letters: str) -> int:
    """1 for A, 27 for AA."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number


def column_letters(number: int) -> str:
    letters = ""
    while number:
        number, rest = divmod(number - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def parse_address(address: str | None) -> tuple[str | None, tuple[int, int, int, int]]:
    """Sheet, first and last column, first and last row of ``Sheet``, ``Sheet!B2:D9`` or ``B2:D9``; an open end is 0."""
    sheet, mark, cells = (address or "").rpartition("!")
    if not mark and not re.fullmatch(r"[A-Z]+\d*:[A-Z]+\d*", cells):
        sheet, cells = cells, ""
    first, _, last = cells.partition(":")
    (left, top), (right, bottom) = (CELL.fullmatch(c).groups() for c in (first, last or first))
    return sheet.strip("'") or None, (column_number(left), column_number(right), int(top or 0), int(bottom or 0))


def _text(node) -> str:
    """Text of a shared or inline string; pronunciation hints are no part of it."""
    return "".join(t.text or "" for part in ([node], node.findall("{*}r")) for run in part for t in run.findall("{*}t"))


def _sheets(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """Name and archive path of every sheet, in the order of the workbook."""
    parse = lambda name: ElementTree.fromstring(archive.read(name))
    targets = {r.get("Id"): r.get("Target") for r in parse("xl/_rels/workbook.xml.rels")}
    link = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
    return [(s.get("name"), posixpath.normpath(posixpath.join("/xl", targets[s.get(link)])).lstrip("/"))
            for s in parse("xl/workbook.xml").iterfind(".//{*}sheet")]


def _cells(archive: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """Number and filled cells of every row, the cells as text by column number."""
    at = 0
    for row in ElementTree.fromstring(archive.read(part)).iterfind(".//{*}row"):
        at, column, found = int(row.get("r") or at + 1), 0, {}
        for cell in row.findall("{*}c"):
            letters = CELL.match(cell.get("r") or "")[1]
            column = column_number(letters) if letters else column + 1
            kind, value = cell.get("t", "n"), cell.findtext("{*}v")
            if kind == "inlineStr":
                value = _text(cell.find("{*}is"))
            elif kind == "s" and value is not None:
                value = shared[int(value)]
            if value and kind != "e":
                found[column] = value
        yield at, found


def workbook_rows(content: bytes, address: str | None = None, header_rows: int = 1) -> list[tuple[str, int, dict[str, str]]]:
    """Sheet, row number and cells by header of every row with a filled cell; none if the file is broken.

    Columns without a header go by their letters, and a header that comes again gets its letters added.
    """
    only, (left, right, top, bottom) = parse_address(address)
    rows = []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            shared = []
            if "xl/sharedStrings.xml" in archive.namelist():
                shared = [_text(s) for s in ElementTree.fromstring(archive.read("xl/sharedStrings.xml")).iterfind(".//{*}si")]
            for sheet, part in _sheets(archive):
                headers: dict[int, str] = {}
                if only is not None and sheet != only:
                    continue
                for number, cells in _cells(archive, part, shared):
                    if number < top or bottom and number > bottom:
                        continue
                    cells = {c: text for c, text in cells.items() if c >= left and not right or left <= c <= right}
                    if number < max(top, 1) + header_rows:
                        for column, text in cells.items():
                            headers[column] = f"{headers[column]} {text}" if column in headers else text
                        continue
                    named: dict[str, str] = {}
                    for column, text in sorted(cells.items()):
                        name = headers.get(column) or column_letters(column)
                        named[f"{name} {column_letters(column)}" if name in named else name] = text
                    if named:
                        rows.append((sheet, number, named))
    except BROKEN:
        return []
    return rows


def sheet_names(content: str) -> F.Column:
    """Names of a workbook's sheets, empty ones too; null if the file is broken."""
    @F.pandas_udf("array<string>")
    def names(files: pd.Series) -> pd.Series:
        def listed(file):
            try:
                with zipfile.ZipFile(io.BytesIO(file)) as archive:
                    return [name for name, _ in _sheets(archive)]
            except BROKEN:
                return None
        return files.map(listed, na_action="ignore")
    return names(content)


def read_workbooks(files: DataFrame, path: str = "file_path", content: str = "content", address: str | None = None,
                   header_rows: int = 1) -> DataFrame:
    """Every filled row of the workbooks: ``path``, ``sheet``, ``row_number`` and ``cells``, a map from header to text.

    ``address`` narrows the read to a sheet (``Sales``), a range (``B2:D9``, ``B:D``) or both (``Sales!B2:D9``).
    """
    parse_address(address)  # a wrong address fails here, not in the tasks

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, file in zip(batch["path"], batch["content"]):
                found = workbook_rows(file, address, header_rows) if file is not None else []
                if found:
                    yield pd.DataFrame([(name, *row) for row in found], columns=["path", "sheet", "row_number", "cells"])

    return (files.select(F.col(path).alias("path"), F.col(content).alias("content"))
            .mapInPandas(read, "path string, sheet string, row_number int, cells map<string,string>")
            .withColumnRenamed("path", path))
