"""Workbooks: cells of every kind, addresses, broken files, and revenue per day against a plain count."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pytest

from diamondlake.plans import workbooks as W
from diamondlake.sources.tables import read_table
from diamondlake.sources.workbook import column_letters, column_number, parse_address, read_workbooks, sheet_names

SPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], shared: str = "") -> bytes:
    """A made-up workbook; each sheet is given by the XML of its rows."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {SPACE} xmlns:r="{LINKS}"><sheets>' + "".join(
            f'<sheet name="{n}" r:id="r{i}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="{"/xl/" if i else ""}worksheets/s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst {SPACE}>{shared}</sst>")
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {SPACE}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


HEAD = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>0</v></c></row>'
TEXTS = "<si><t>name</t></si><si><r><t>to</t></r><r><t>tal</t></r><rPh><t>x</t></rPh></si>"
ROWS = ('<row r="2"/><row r="3"><c r="A3" t="inlineStr"><is><t>Ann</t></is></c><c r="C3" t="str"><v>Bo</v></c><c r="AB3"><v>7</v></c></row>'
        '<row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c></row><row r="9"><c r="B9"><v></v></c></row>')


def test_cells_headers_and_addresses(spark):
    whole = workbook({"First": HEAD + ROWS, "Empty": "", "Other one": HEAD + ROWS}, TEXTS)
    files = [("a", whole), ("cut", whole[:-40]), ("text", b"no workbook"), ("none", None), ("bad cell", workbook({"S": HEAD + ROWS}, "")),
             ("bad xml", workbook({"S": HEAD + ROWS, "T": "<row>"}, TEXTS))]
    table = spark.createDataFrame(files, "file_path string, content binary")
    read = lambda **how: [tuple(r) for r in read_workbooks(table, **how).collect()]
    rows = [(3, {"name": "Ann", "name C": "Bo", "AB": "7"}), (4, {"name": "1"})]
    assert read() == [("a", sheet, *row) for sheet in ("First", "Other one") for row in rows]
    assert read(address="Other one!A1:B3") == [("a", "Other one", 3, {"name": "Ann"})]
    assert read(address="Empty") == read(address="No such sheet") == []
    assert read(address="First!A3:C9", header_rows=0) == [("a", "First", 3, {"A": "Ann", "C": "Bo"}), ("a", "First", 4, {"A": "1"})]
    assert read(address="First!B:C") == [("a", "First", 3, {"name": "Bo"})]
    names = {r[0]: r[1] for r in table.select("file_path", sheet_names("content")).collect()}
    assert names["a"] == ["First", "Empty", "Other one"] and names["cut"] is names["text"] is names["none"] is None
    assert parse_address("'My sheet'!B2:AA9") == ("My sheet", (2, 27, 2, 9))
    assert all(column_number(column_letters(n)) == n for n in range(1, 2000))


def revenue_by_hand(files):
    """Revenue per attendance row, read with regular expressions."""
    for path, content in files:
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        part = lambda n: z.read(n).decode()
        shared = re.findall(r"<t[^>]*>([^<]*)</t>", part("xl/sharedStrings.xml"))
        sheets = {}
        for i, name in enumerate(re.findall(r'<sheet name="([^"]+)"', part("xl/workbook.xml")), 1):
            found = [{c: shared[int(v)] if kind else v for c, kind, v in re.findall(r'<c r="([A-Z]+)\d+"( t="s")?><v>([^<]*)</v>', row)}
                     for row in re.findall(r"<row.*?</row>", part(f"xl/worksheets/sheet{i}.xml"))]
            sheets[name] = [{found[0][c]: v for c, v in row.items()} for row in found[1:] if row]
        sums = {s: defaultdict(float) for s in ("Concessions", "Merchandise")}
        for sheet, by_day in sums.items():
            for row in sheets.get(sheet, []):
                by_day[row.get("game_date")] += float(row["total_revenue_usd"]) if "total_revenue_usd" in row else 0
        for row in sheets["Attendance"]:
            day = row.get("game_date")
            yield (path, day and dt.date(1899, 12, 30) + dt.timedelta(int(float(day))), row.get("home_team"), row.get("opponent"),
                   int(row["attendance"]) if "attendance" in row else None, float(row["gate_revenue_usd"]) if "gate_revenue_usd" in row else None,
                   *[by_day.get(day) if day else None for by_day in sums.values()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_park_day_revenue(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    books = read_table(spark, base, "landed_files").where("kind = 'workbook'").select("file_path", "content").collect()
    order = lambda r: tuple((x is None, str(x)) for x in r[:5])
    got = sorted(map(tuple, W.park_day_revenue(spark, base).collect()), key=order)
    want = sorted(revenue_by_hand(books), key=order)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and g[5:] == pytest.approx(w[5:])
    assert {r.sheet for r in W.workbook_sheet_rows(spark, base).select("sheet").distinct().collect()} == {"Attendance", "Concessions", "Merchandise"}
