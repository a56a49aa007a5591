"""Casino slot plays: bronze ingest stream, stateless enrichment, floor marts, path parity.

Events land as lines in files; a line may be delivered again in the next
file (same event_id and values, other file_name/line_no). Bronze keeps one
row per event (the copy with the smallest (file_name, line_no)) and flags
timestamps that cannot be read. Silver adds event time, net outcome, bet
tier, win flag and hour. The same functions run on a stream or a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.functions.codes import tier
from diamondlake.functions.timeparts import utc_hour
from diamondlake.operators.dedupe import latest_per_key
from diamondlake.operators.upsert import upsert_table
from diamondlake.sources.tables import landed_stream, read_current, read_table, work_dir
from diamondlake.streaming.runner import run_available_now

# Accepted timestamp forms, both read as UTC.
ISO_Z_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
SLASH_RE = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"

# Bet tiers: (exclusive upper bound, label); at or above the last bound is 'Whale'.
BET_TIERS = [(10, "Low"), (100, "Medium"), (500, "High")]
TOP_BET_TIER = "Whale"

BRONZE_COLUMNS = ["event_id", "machine_id", "casino_floor", "game_type", "player_id", "bet_amount",
                  "win_amount", "event_timestamp", "file_name", "line_no"]


def event_time(c="event_timestamp") -> Column:
    """Instant of an event timestamp text in either accepted form; null when unreadable."""
    s = F.col(c) if isinstance(c, str) else c
    iso = F.when(s.rlike(ISO_Z_RE), F.try_to_timestamp(s))
    slash = F.when(s.rlike(SLASH_RE),
                   F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy/MM/dd HH:mm:ss Z")))
    return F.coalesce(iso, slash)


def bronze_rows(df: DataFrame) -> DataFrame:
    """One row per event_id (smallest (file_name, line_no) copy) with the bad-timestamp flag."""
    first = latest_per_key(df.select(*BRONZE_COLUMNS), ["event_id"],
                           [F.col("file_name").asc(), F.col("line_no").asc()])
    return first.withColumn(
        "bad_timestamp", F.col("event_timestamp").isNotNull() & event_time().isNull())


def enrich(bronze: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """Stateless enrichment; identical on a stream or a batch."""
    ts = event_time()
    bet = F.col("bet_amount")
    extra = ["file_name", "line_no"] if keep_provenance else []
    return bronze.select(
        *extra, "event_id", "machine_id", "casino_floor", "game_type", "player_id", "bet_amount", "win_amount",
        ts.alias("event_ts"),
        F.when(bet.isNotNull(), F.round(F.col("win_amount") - bet, 2)).alias("net_outcome"),
        tier(bet, BET_TIERS, TOP_BET_TIER).alias("bet_tier"),
        (F.col("win_amount") > 0).alias("is_win"),
        utc_hour(ts).alias("event_hour"))


def batch_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(bronze_rows(read_table(spark, base_dir, "slot_plays")))


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------

def _landing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_stream(spark, base_dir, "slot_plays")


def run_bronze_stream(spark: SparkSession, base_dir: str) -> str:
    """Stream landed events into the bronze table; returns the table folder."""
    target = work_dir(spark, base_dir, "slots", "bronze")
    ckpt = work_dir(spark, base_dir, "slots", "_progress", "bronze")

    def on_batch(df: DataFrame, batch_id: str) -> None:
        upsert_table(spark, target, bronze_rows(df), ["event_id"],
                     order=[F.col("file_name").asc(), F.col("line_no").asc()],
                     batch_key=f"bronze-{batch_id}")

    run_available_now(_landing_stream(spark, base_dir), on_batch, ckpt, "slot_bronze")
    return target


def run_silver_stream(spark: SparkSession, base_dir: str) -> str:
    """Stream landed events through bronze rules and enrichment into silver (own progress)."""
    target = work_dir(spark, base_dir, "slots", "silver")
    ckpt = work_dir(spark, base_dir, "slots", "_progress", "silver")

    def on_batch(df: DataFrame, batch_id: str) -> None:
        upsert_table(spark, target, enrich(bronze_rows(df), keep_provenance=True), ["event_id"],
                     order=[F.col("file_name").asc(), F.col("line_no").asc()],
                     batch_key=f"silver-{batch_id}")

    run_available_now(_landing_stream(spark, base_dir), on_batch, ckpt, "slot_silver")
    return target


def slot_stream_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze casino events, built by the run-to-completion stream."""
    path = run_bronze_stream(spark, base_dir)
    return read_current(spark, path).select(*BRONZE_COLUMNS, "bad_timestamp")


def stream_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    path = run_silver_stream(spark, base_dir)
    return read_current(spark, path).drop("file_name", "line_no")


_TS_SQL = f"""coalesce(
    CASE WHEN regexp_matches(event_timestamp, '{ISO_Z_RE}') THEN try_cast(event_timestamp AS TIMESTAMPTZ) END,
    CASE WHEN regexp_matches(event_timestamp, '{SLASH_RE}')
         THEN try_strptime(event_timestamp || ' +0000', '%Y/%m/%d %H:%M:%S %z') END)"""

SLOT_STREAM_BRONZE_SQL = f"""
SELECT event_id, machine_id, casino_floor, game_type, player_id, bet_amount, win_amount, event_timestamp,
       file_name, line_no, event_timestamp IS NOT NULL AND {_TS_SQL} IS NULL AS bad_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) AS rn FROM slot_plays)
WHERE rn = 1
"""

_SILVER_SQL = f"""
WITH b AS ({SLOT_STREAM_BRONZE_SQL}),
silver AS (
  SELECT event_id, machine_id, casino_floor, game_type, player_id, bet_amount, win_amount,
         {_TS_SQL} AS event_ts,
         CASE WHEN bet_amount IS NOT NULL THEN round(win_amount - bet_amount, 2) END AS net_outcome,
         CASE WHEN bet_amount IS NULL THEN NULL WHEN bet_amount < 10 THEN 'Low' WHEN bet_amount < 100 THEN 'Medium'
              WHEN bet_amount < 500 THEN 'High' ELSE 'Whale' END AS bet_tier,
         win_amount > 0 AS is_win,
         CAST(hour({_TS_SQL} AT TIME ZONE 'UTC') AS INTEGER) AS event_hour
  FROM b)
"""

SLOT_ENRICH_SQL = _SILVER_SQL + "SELECT * FROM silver"


def slot_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver casino plays (enriched bronze)."""
    return batch_silver(spark, base_dir)


# ---------------------------------------------------------------------------
# Marts over silver
# ---------------------------------------------------------------------------

def floor_revenue(silver: DataFrame) -> DataFrame:
    bets = F.sum("bet_amount")
    pays = F.sum("win_amount")
    return (silver.groupBy("casino_floor")
            .agg(F.count(F.lit(1)).alias("total_plays"), bets.alias("total_bets"),
                 pays.alias("total_payouts"), (F.coalesce(bets, F.lit(0.0)) - pays).alias("house_revenue"))
            .orderBy(F.col("house_revenue").desc()))


def slot_floor_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per casino floor: plays, bets, payouts and house revenue."""
    return floor_revenue(batch_silver(spark, base_dir))


SLOT_FLOOR_REVENUE_SQL = _SILVER_SQL + """
SELECT casino_floor, count(*) AS total_plays, sum(bet_amount) AS total_bets, sum(win_amount) AS total_payouts,
       coalesce(sum(bet_amount), 0) - sum(win_amount) AS house_revenue
FROM silver GROUP BY casino_floor ORDER BY house_revenue DESC
"""


def slot_busiest_machines(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` machines by plays, with amount wagered."""
    s = batch_silver(spark, base_dir)
    return (s.groupBy("machine_id", "casino_floor", "game_type")
            .agg(F.count(F.lit(1)).alias("total_plays"), F.sum("bet_amount").alias("total_wagered"))
            .orderBy(F.col("total_plays").desc(), F.col("machine_id").asc(),
                     F.col("casino_floor").asc(), F.col("game_type").asc())
            .limit(n))


SLOT_BUSIEST_MACHINES_SQL = _SILVER_SQL + """
SELECT machine_id, casino_floor, game_type, count(*) AS total_plays, sum(bet_amount) AS total_wagered
FROM silver GROUP BY ALL ORDER BY total_plays DESC, machine_id, casino_floor, game_type LIMIT 10
"""


def slot_game_type_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, losses, win % , average bet and average winning payout per game type."""
    s = batch_silver(spark, base_dir)
    return (s.groupBy("game_type")
            .agg(F.count(F.lit(1)).alias("total_plays"), F.count_if("is_win").alias("wins"),
                 F.count_if(~F.col("is_win")).alias("losses"),
                 (F.count_if("is_win") * 100.0 / F.count(F.lit(1))).alias("win_pct"),
                 F.avg("bet_amount").alias("avg_bet"),
                 F.avg(F.when(F.col("is_win"), F.col("win_amount"))).alias("avg_win_payout")))


SLOT_GAME_TYPE_OUTCOMES_SQL = _SILVER_SQL + """
SELECT game_type, count(*) AS total_plays, count(*) FILTER (WHERE is_win) AS wins,
       count(*) FILTER (WHERE NOT is_win) AS losses, 100.0 * count(*) FILTER (WHERE is_win) / count(*) AS win_pct,
       avg(bet_amount) AS avg_bet, avg(win_amount) FILTER (WHERE is_win) AS avg_win_payout
FROM silver GROUP BY game_type
"""


def slot_bet_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays, distinct players, wagered and house revenue per bet tier."""
    s = batch_silver(spark, base_dir)
    with_bet = F.col("bet_amount").isNotNull()
    return (s.groupBy("bet_tier")
            .agg(F.count(F.lit(1)).alias("total_plays"), F.count_distinct("player_id").alias("unique_players"),
                 F.sum("bet_amount").alias("total_wagered"),
                 (F.sum("bet_amount") - F.sum(F.when(with_bet, F.col("win_amount")))).alias("house_revenue")))


SLOT_BET_TIER_SUMMARY_SQL = _SILVER_SQL + """
SELECT bet_tier, count(*) AS total_plays, count(DISTINCT player_id) AS unique_players,
       sum(bet_amount) AS total_wagered,
       sum(bet_amount) - sum(win_amount) FILTER (WHERE bet_amount IS NOT NULL) AS house_revenue
FROM silver GROUP BY bet_tier
"""

_PARITY_METRICS = ["total_plays", "total_bets", "total_payouts", "house_revenue"]


def parity(a: DataFrame, b: DataFrame, key: str, metrics: list[str], rel_tol: float = 1e-9) -> DataFrame:
    """Rows (key, metric) where two result tables disagree beyond a relative tolerance."""
    def long(df, name):
        stack = "stack({}, {}) as (metric, {})".format(
            len(metrics), ", ".join(f"'{m}', cast({m} as double)" for m in metrics), name)
        return df.selectExpr(key, stack)
    j = long(a, "value_a").join(long(b, "value_b"), [key, "metric"], "full")
    va, vb = F.col("value_a"), F.col("value_b")
    differs = (va.isNull() != vb.isNull()) | (
        F.abs(va - vb) > F.lit(rel_tol) * F.greatest(F.abs(va), F.abs(vb), F.lit(1.0)))
    return j.filter(F.coalesce(differs, F.lit(False))).select(key, "metric", "value_a", "value_b")


def slot_path_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floor revenue over the stream-built silver vs. over a batch read: rows that differ."""
    a = floor_revenue(stream_silver(spark, base_dir))
    b = floor_revenue(batch_silver(spark, base_dir))
    return parity(a, b, "casino_floor", _PARITY_METRICS)
