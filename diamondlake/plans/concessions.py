"""Point-of-sale concession marts.

``concession_orders`` holds one row per order with its lines as an array of
structs. Till retries land an order more than once (identical rows), some
lines are VOID (qty -1, null category and price) and some order totals
disagree with their lines. Every mart starts from ``order_lines``: distinct
orders exploded to their valid lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.functions.timeparts import utc_month
from diamondlake.sources.tables import overwrite_table, read_table

ALL = "All"


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order_id (repeated rows of an order are identical copies)."""
    return read_table(spark, base_dir, "concession_orders").dropDuplicates(["order_id"])


def is_valid(line: Column) -> Column:
    """A line that was sold: not VOID, with a price and a category."""
    return (line["qty"] > 0) & line["unit_price"].isNotNull() & line["category"].isNotNull()


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines of distinct orders with 1-based position and revenue."""
    o = distinct_orders(spark, base_dir)
    exploded = o.select("order_id", "game_id", "venue_id", "stand_id", "order_ts",
                        F.lower("payment_type").alias("payment_type"),
                        F.posexplode("lines").alias("_pos", "_l"))
    return (exploded
            .filter(is_valid(F.col("_l")))
            .select("order_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "game_id", "venue_id",
                    "stand_id", "order_ts", "payment_type",
                    F.col("_l.item_code").alias("item_code"), F.col("_l.category").alias("category"),
                    F.col("_l.qty").alias("qty"), F.col("_l.unit_price").alias("unit_price"),
                    (F.col("_l.qty") * F.col("_l.unit_price")).alias("revenue")))


_LINES_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM concession_orders)
           WHERE rn = 1),
x AS (SELECT order_id, game_id, venue_id, stand_id, order_ts, lower(payment_type) AS payment_type,
             unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS l FROM o),
lines AS (SELECT order_id, CAST(line_no AS INTEGER) AS line_no, game_id, venue_id, stand_id, order_ts,
                 payment_type, l.item_code AS item_code, l.category AS category, l.qty AS qty,
                 l.unit_price AS unit_price, l.qty * l.unit_price AS revenue
          FROM x WHERE l.qty > 0 AND l.unit_price IS NOT NULL AND l.category IS NOT NULL)
"""

CONCESSION_ORDER_LINES_SQL = _LINES_SQL + "SELECT * FROM lines"


def concession_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per valid order line with revenue."""
    return order_lines(spark, base_dir)


def order_total_mismatches(spark: SparkSession, base_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Orders whose stated total differs from the revenue of their valid lines by more than ``tolerance``."""
    rev = order_lines(spark, base_dir).groupBy("order_id").agg(F.sum("revenue").alias("line_revenue"))
    o = distinct_orders(spark, base_dir).select("order_id", "order_total")
    return (o.join(rev, "order_id", "left")
            .withColumn("line_revenue", F.coalesce("line_revenue", F.lit(0.0)))
            .withColumn("difference", F.col("order_total") - F.col("line_revenue"))
            .filter(F.abs("difference") > tolerance))


def concession_per_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per attendee per game, then averaged per venue (not pooled)."""
    game_rev = (order_lines(spark, base_dir).filter(F.col("game_id").isNotNull())
                .groupBy("game_id").agg(F.sum("revenue").alias("revenue")))
    games = (read_table(spark, base_dir, "games").filter(F.col("attendance") > 0)
             .select("game_id", "venue_id", "attendance"))
    per_game = (games.join(game_rev, "game_id", "left")
                .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
                .withColumn("per_cap", F.col("revenue") / F.col("attendance")))
    return (per_game.groupBy("venue_id")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("revenue").alias("total_revenue"),
                 F.avg("per_cap").alias("avg_per_cap")))


CONCESSION_PER_CAP_SQL = _LINES_SQL + """
, gr AS (SELECT game_id, sum(revenue) AS revenue FROM lines WHERE game_id IS NOT NULL GROUP BY game_id),
pg AS (SELECT g.game_id, g.venue_id, coalesce(gr.revenue, 0.0) AS revenue,
              coalesce(gr.revenue, 0.0) / g.attendance AS per_cap
       FROM games g LEFT JOIN gr ON gr.game_id = g.game_id WHERE g.attendance > 0)
SELECT venue_id, count(*) AS games, sum(revenue) AS total_revenue, avg(per_cap) AS avg_per_cap
FROM pg GROUP BY venue_id
"""


def concession_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly (UTC) revenue, units and distinct orders per category."""
    lines = order_lines(spark, base_dir)
    return (lines.groupBy(utc_month("order_ts").alias("month"), "category")
            .agg(F.sum("revenue").alias("revenue"), F.sum("qty").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("orders")))


CONCESSION_CATEGORY_MONTH_SQL = _LINES_SQL + """
SELECT CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month, category,
       sum(revenue) AS revenue, CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
FROM lines GROUP BY 1, 2
"""


def concession_top_items(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` items with the highest revenue at each venue, ranked 1..n."""
    per_item = (order_lines(spark, base_dir).groupBy("venue_id", "item_code")
                .agg(F.sum("revenue").alias("revenue"), F.sum("qty").cast("bigint").alias("units")))
    w = Window.partitionBy("venue_id").orderBy(F.col("revenue").desc(), F.col("item_code").asc())
    return (per_item.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("venue_id", "rank", "item_code", "revenue", "units"))


CONCESSION_TOP_ITEMS_SQL = _LINES_SQL + """
, pi AS (SELECT venue_id, item_code, sum(revenue) AS revenue, CAST(sum(qty) AS BIGINT) AS units
         FROM lines GROUP BY 1, 2)
SELECT venue_id, rank, item_code, revenue, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY venue_id ORDER BY revenue DESC, item_code) AS INTEGER) AS rank
  FROM pi) WHERE rank <= 5
"""


def concession_revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and distinct orders over every venue/category/payment grouping, 'All' for rolled-up.

    An order has one venue and one payment type. So each order gives one row per
    category that it holds and one for all (a null category), and counting these
    rows counts distinct orders: no grouping ever holds order ids.
    """
    orders = distinct_orders(spark, base_dir).select(
        F.col("venue_id").cast("string").alias("venue"), F.lower("payment_type").alias("payment_type"),
        F.filter("lines", is_valid).alias("lines")).filter(F.size("lines") > 0)
    members = F.concat(F.array_distinct(F.col("lines.category")), F.array(F.lit(None).cast("string")))
    inside = F.filter("lines", lambda line: F.col("category").isNull() | (line["category"] == F.col("category")))
    sold = F.aggregate(inside, F.lit(0.0), lambda total, line: total + line["qty"] * line["unit_price"])
    base = (orders.select("venue", "payment_type", "lines", F.explode(members).alias("category"))
            .groupBy("venue", "payment_type", "category")
            .agg(F.sum(sold).alias("revenue"), F.count(F.lit(1)).alias("orders")))
    cube = (base.groupingSets([["category", *kept] for kept in (["venue", "payment_type"], ["venue"], ["payment_type"], [])],
                              "category", "venue", "payment_type")
            .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
                 F.grouping("venue").alias("_gv"), F.grouping("payment_type").alias("_gp")))
    return cube.select(
        F.when(F.col("_gv") == 1, ALL).otherwise(F.col("venue")).alias("venue"),
        F.coalesce("category", F.lit(ALL)).alias("category"),
        F.when(F.col("_gp") == 1, ALL).otherwise(F.col("payment_type")).alias("payment"),
        "revenue", "orders")


CONCESSION_REVENUE_CUBE_SQL = _LINES_SQL + """
SELECT CASE WHEN grouping(venue) = 1 THEN 'All' ELSE venue END AS venue,
       CASE WHEN grouping(category) = 1 THEN 'All' ELSE category END AS category,
       CASE WHEN grouping(payment_type) = 1 THEN 'All' ELSE payment_type END AS payment,
       sum(revenue) AS revenue, count(DISTINCT order_id) AS orders
FROM (SELECT CAST(venue_id AS VARCHAR) AS venue, category, payment_type, order_id, revenue FROM lines) t
GROUP BY CUBE (venue, category, payment_type)
"""


def slice_cube(cube: DataFrame, **fixed: str) -> DataFrame:
    """Rows of a cube with the given members fixed and every other dimension at 'All'.

    Summing a measure over the returned rows never double counts, because
    each row is one disjoint slice of the grand total.
    """
    out = cube
    for dim in ("venue", "category", "payment"):
        if dim in fixed:
            v = fixed[dim]
            out = out.filter(F.col(dim) != ALL) if v == "*" else out.filter(F.col(dim) == v)
        else:
            out = out.filter(F.col(dim) == ALL)
    return out


DEFAULT_RESCALE_CATEGORIES = ["beer", "beverage"]
DEFAULT_RESCALE_FACTOR = 1.1


def concession_price_rescale(spark: SparkSession, base_dir: str,
                             categories: list[str] | None = None,
                             factor: float = DEFAULT_RESCALE_FACTOR) -> DataFrame:
    """Distinct orders with unit prices of the chosen categories multiplied by ``factor``.

    The order total is scaled only when every line of the order is in the
    chosen categories; lines keep their order.
    """
    cats = categories if categories is not None else DEFAULT_RESCALE_CATEGORIES
    cat_lit = F.array(*[F.lit(c) for c in cats]) if cats else F.array().cast("array<string>")
    o = distinct_orders(spark, base_dir)

    def in_set(l):
        return F.coalesce(F.array_contains(cat_lit, l["category"]), F.lit(False))

    new_lines = F.transform("lines", lambda l: F.when(
        in_set(l), l.withField("unit_price", l["unit_price"] * F.lit(factor))).otherwise(l))
    all_in = F.forall("lines", in_set)
    return o.select("order_id", "game_id", "venue_id", "stand_id", "order_ts", "payment_type", "fan_id",
                    new_lines.alias("lines"),
                    F.when(all_in, F.col("order_total") * F.lit(factor))
                     .otherwise(F.col("order_total")).alias("order_total"))


CONCESSION_PRICE_RESCALE_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM concession_orders)
           WHERE rn = 1)
SELECT order_id, game_id, venue_id, stand_id, order_ts, payment_type, fan_id,
       list_transform(lines, lambda l: CASE WHEN coalesce(l.category IN ('beer', 'beverage'), false)
           THEN struct_pack(item_code := l.item_code, category := l.category, qty := l.qty,
                            unit_price := l.unit_price * 1.1)
           ELSE l END) AS lines,
       CASE WHEN coalesce(list_bool_and(list_transform(lines,
                 lambda l: coalesce(l.category IN ('beer', 'beverage'), false))), true)
            THEN order_total * 1.1 ELSE order_total END AS order_total
FROM o
"""


def write_price_rescale(spark: SparkSession, base_dir: str, table_dir: str,
                        categories: list[str] | None = None, factor: float = DEFAULT_RESCALE_FACTOR) -> str:
    """Replace the orders table with the rescaled one in a single atomic refresh."""
    return overwrite_table(concession_price_rescale(spark, base_dir, categories, factor), table_dir)
