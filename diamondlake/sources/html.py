"""Table rows from scraped HTML pages.

Statistics sites often ship some tables inside HTML comments (a script
un-hides them in the browser), and key every cell by an attribute such as
``data-stat`` rather than by column position.  ``html_table_rows`` reads
each page once, un-hides commented markup, and emits one row per body row
of every table: the table's id, the row's position, and a map from the
cell attribute to the cell text.  Header rows (all ``th`` cells, or rows
inside ``thead`` or with a header class) are skipped.

Parsing runs in ``mapInPandas`` with the standard library's HTML parser,
one page at a time inside each Spark task; pages are never gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

ROW_SCHEMA = "table_id string, row_index int, cells map<string,string>"
COMMENT = re.compile(r"<!--(.*?)-->", re.S)
HEADER_CLASSES = {"thead", "over_header", "spacer"}


def uncomment_tables(html: str) -> str:
    """Replace each comment that holds a table by its content, so the table is parsed."""
    return COMMENT.sub(lambda m: m.group(1) if "<table" in m.group(1).lower() else "", html)


class _Tables(HTMLParser):
    def __init__(self, key_attr: str):
        super().__init__(convert_charrefs=True)
        self.key_attr = key_attr
        self.rows: list[tuple[str, int, dict]] = []
        self.tables: list[dict] = []   # stack of open tables

    def end_cell(self):
        """Close the innermost table's open cell; HTML lets pages leave out ``</td>``."""
        t = self.tables[-1]
        cell, t["cell"] = t["cell"], None
        if cell is not None and cell["key"] and t["row"] is not None:
            t["row"]["cells"][cell["key"]] = " ".join("".join(cell["text"]).split())

    def end_row(self):
        """Close the open row, with or without ``</tr>``."""
        self.end_cell()
        t = self.tables[-1]
        r, t["row"] = t["row"], None
        if r is not None and not r["skip"] and not r["all_th"] and r["cells"]:
            self.rows.append((t["id"], t["n"], r["cells"]))
            t["n"] += 1

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            self.tables.append({"id": a.get("id") or f"table_{len(self.rows)}_{len(self.tables)}",
                                "head": False, "row": None, "cell": None, "n": 0})
        elif not self.tables:
            return
        t = self.tables[-1]
        if tag in ("thead", "tbody", "tfoot"):
            self.end_row()
            t["head"] = tag == "thead"
        elif tag == "tr":
            self.end_row()
            classes = set((a.get("class") or "").split())
            t["row"] = {"cells": {}, "all_th": True, "skip": t["head"] or bool(classes & HEADER_CLASSES)}
        elif tag in ("td", "th") and t["row"] is not None:
            self.end_cell()
            if tag == "td":
                t["row"]["all_th"] = False
            t["cell"] = {"key": a.get(self.key_attr), "text": []}

    def handle_endtag(self, tag):
        if not self.tables:
            return
        if tag in ("td", "th"):
            self.end_cell()
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            self.end_row()
        elif tag == "table":
            self.end_row()
            self.tables.pop()

    def handle_data(self, data):
        if self.tables and self.tables[-1]["cell"] is not None:
            self.tables[-1]["cell"]["text"].append(data)

    def close(self):
        super().close()
        while self.tables:
            self.handle_endtag("table")


def parse_tables(html: str | None, key_attr: str = "data-stat") -> list[tuple[str, int, dict]]:
    """(table_id, row_index, {attribute: text}) for every body row of every table in ``html``."""
    if not html:
        return []
    p = _Tables(key_attr)
    p.feed(uncomment_tables(html))
    p.close()
    return p.rows


def html_table_rows(pages: DataFrame, key_attr: str = "data-stat", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per table body row of every page, cells keyed by ``key_attr``, beside the page's columns ``keep``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [(*own, *row) for *own, html in zip(*[b[c] for c in keep], b["html"]) for row in parse_tables(html, key_attr)]
            yield pd.DataFrame(out, columns=[*keep, "table_id", "row_index", "cells"])

    own = "".join(f"{c} {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return pages.select(*keep, "html").mapInPandas(run, own + ROW_SCHEMA)
