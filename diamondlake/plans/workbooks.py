"""Jobs on landed spreadsheet workbooks: their rows, and revenue per ballpark day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from diamondlake.sources.tables import read_table
from diamondlake.sources.workbook import read_workbooks

#: Spreadsheets count days from here.
FIRST_DAY = "1899-12-30"


def workbook_sheet_rows(spark: SparkSession, base_dir: str, address: str | None = None, header_rows: int = 1) -> DataFrame:
    """Rows of all sheets of all landed workbooks, as header-to-text maps."""
    books = read_table(spark, base_dir, "landed_files").where("kind = 'workbook'")
    return read_workbooks(books, address=address, header_rows=header_rows)


def cell(name: str, kind: str = "string") -> Column:
    """A cell by its header, null if it is empty or of another type."""
    return F.expr(f"try_cast(cells['{name}'] AS {kind})")


def cell_date(name: str) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(cell(name, "double")).cast("int"))


def park_day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate, concession and merchandise revenue of each row of the attendance sheets.

    Files are unpacked once and their rows shuffled once: a window adds up the other sheets' revenue of the same
    file and day beside each attendance row, so rows of one sheet never multiply those of another.
    """
    day = Window.partitionBy("file_path", "game_date")

    def revenue(sheet: str) -> Column:
        total = F.sum(F.when(F.col("sheet") == sheet, cell("total_revenue_usd", "double"))).over(day)
        return F.when(F.col("game_date").isNotNull(), total)

    rows = workbook_sheet_rows(spark, base_dir).where(F.col("sheet").isin("Attendance", "Concessions", "Merchandise"))
    dated = rows.withColumn("game_date", cell_date("game_date"))
    both = dated.withColumns({"concession_revenue": revenue("Concessions"), "merch_revenue": revenue("Merchandise")})
    return both.where("sheet = 'Attendance'").select(
        "file_path", "game_date", cell("home_team").alias("home_team"), cell("opponent").alias("opponent"),
        cell("attendance", "double").cast("bigint").alias("attendance"),
        cell("gate_revenue_usd", "double").alias("gate_revenue"), "concession_revenue", "merch_revenue")
