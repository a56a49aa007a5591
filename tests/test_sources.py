"""HTML table extraction and the quality event log, against hand-built expectations."""

from __future__ import annotations

from pyspark.sql import functions as F

from diamondlake.operators.event_log import expectation_counts
from diamondlake.plans import pitch_quality as P
from diamondlake.plans.scraped import html_table_rows
from diamondlake.sources.html import html_table_rows as extract_rows
from diamondlake.sources.html import parse_tables

# Made-up page for the test: one visible table, one hidden in a comment, a
# header row inside tbody, a cell without the key attribute and entities.
PAGE = """<html><body>
<table id="totals"><thead><tr><th data-stat="player">Player</th><th data-stat="pts">PTS</th></tr></thead>
<tbody><tr><th data-stat="player">A&amp;B Smith</th><td data-stat="pts">12</td></tr>
<tr class="thead"><th>Player</th><th>PTS</th></tr>
<tr><th data-stat="player">  Lee
  Park </th><td data-stat="pts"></td><td>ignored</td></tr></tbody></table>
<!-- <div><table id="advanced"><tr><td data-stat="per">21.5</td></tr></table></div> -->
<!-- just a note -->
</body></html>"""


def test_parse_tables_unhides_and_skips_headers():
    rows = parse_tables(PAGE)
    assert rows == [("totals", 0, {"player": "A&B Smith", "pts": "12"}),
                    ("totals", 1, {"player": "Lee Park", "pts": ""}),
                    ("advanced", 0, {"per": "21.5"})]
    assert parse_tables(None) == [] and parse_tables("<p>no tables</p>") == []


def test_html_rows_in_spark(spark):
    pages = spark.createDataFrame([(1, "http://example.test/a", PAGE), (2, "http://example.test/b", None),
                                   (3, "http://example.test/c", "<table><tr><td data-stat='x'>1</td>")],
                                  "page_id long, url string, html string")
    got = sorted((r.page_id, r.table_id, r.row_index, dict(r.cells)) for r in extract_rows(pages).collect())
    assert got == [(1, "advanced", 0, {"per": "21.5"}), (1, "totals", 0, {"player": "A&B Smith", "pts": "12"}),
                   (1, "totals", 1, {"player": "Lee Park", "pts": ""}), (3, "table_0_0", 0, {"x": "1"})]


def test_rows_with_end_tags_left_out():
    page = ("<table id=t><thead><tr><th data-stat=a>A<tbody><tr><td data-stat=a>1<td data-stat=b>2"
            "<tr><td data-stat=a>3</td><td data-stat=b><table id=u><tr><td data-stat=c>x</table>4<tr><td data-stat=a>5</table>")
    assert parse_tables(page) == [("t", 0, {"a": "1", "b": "2"}), ("u", 0, {"c": "x"}), ("t", 1, {"a": "3", "b": "4"}), ("t", 2, {"a": "5"})]


def test_html_rows_on_landed_pages(spark, sf_small):
    df = html_table_rows(spark, sf_small)
    assert df.columns == ["page_id", "url", "table_id", "row_index", "cells"]
    df.count()


def test_event_log_round_trip(spark, odd_dir):
    got = {r.expectation: r for r in P.expectation_log_parse(spark, odd_dir).collect()}
    failures = {r.rule_name: r.failures for r in P.pitch_dq_failures_by_rule(spark, odd_dir).collect()}
    rows = spark.read.parquet(f"{odd_dir}/pitch_log.parquet").count()
    assert set(got) == {r.name for r in P.pitch_rules()}
    for name, r in got.items():
        assert r.failed_records == failures.get(name, 0)
        assert r.passed_records + r.failed_records == rows


def test_event_log_parser_ignores_other_events(spark):
    # Made-up log lines for the test.
    details = ('{"flow_progress":{"status":"COMPLETED","data_quality":{"expectations":'
               '[{"name":"e1","dataset":"d","passed_records":3,"failed_records":1}]}}}')
    log = spark.createDataFrame([("flow_progress", details), ("flow_progress", details),
                                 ("update_progress", '{"update_progress":{"state":"RUNNING"}}'),
                                 ("flow_progress", '{"flow_progress":{"status":"RUNNING"}}')],
                                "event_type string, details string")
    r = expectation_counts(log).collect()
    assert [(x.dataset, x.expectation, x.passed_records, x.failed_records) for x in r] == [("d", "e1", 6, 2)]
    assert abs(r[0].failure_rate - 0.25) < 1e-12
