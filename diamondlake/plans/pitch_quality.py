"""Data quality over pitches: rule checks with quarantine, history, contracts, orphans, profiles, drift."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.functions.codes import canonical_side
from diamondlake.operators import quality as Q
from diamondlake.operators.dedupe import latest_per_key
from diamondlake.operators.drift import js_distance, ks_statistic
from diamondlake.operators.profile import profile_columns, suggest_rules
from diamondlake.operators.upsert import replace_by_key
from diamondlake.plans.pitches import PITCH_SILVER_SQL, pitch_silver
from diamondlake.sources.tables import overwrite_table, read_current, read_table

DEFAULT_RUN_DATE = dt.date(2025, 12, 31)
# Pitch type codes accepted as written (no trimming or case folding).
PITCH_TYPE_ENUM = ["FF", "SI", "SL", "CU", "CH", "FC", "KC", "FS"]


def pitch_rules(run_date: dt.date = DEFAULT_RUN_DATE) -> list[Q.Rule]:
    """The rule set for raw pitch rows."""
    return [
        Q.not_null("pitch_id_not_null", "pitch_id"),
        Q.not_null("game_id_not_null", "game_id"),
        Q.not_null("pitcher_id_not_null", "pitcher_id"),
        Q.not_null("batter_id_not_null", "batter_id"),
        Q.in_range("pitch_speed_in_range", "start_speed", 40, 110),
        Q.Rule("speed_above_min", Q.ERROR,
               lambda: F.col("start_speed").isNull() | (F.col("start_speed") <= 0)),
        Q.in_range("batting_avg_in_range", "batting_avg", 0, 1),
        Q.Rule("game_date_not_future", Q.ERROR, lambda: F.col("game_date") > F.lit(run_date)),
        Q.is_unique("pitch_id_unique", ["pitch_id"]),
        Q.in_range("inning_in_range", "inning", 1, 20, Q.WARN),
        Q.in_list("pitch_type_in_enum", "pitch_type", PITCH_TYPE_ENUM, Q.WARN),
    ]


def annotated_pitches(spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return Q.annotate(read_table(spark, base_dir, "pitch_log"), pitch_rules(run_date))


def pitch_dq_annotate(spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                      errors_only: bool = False) -> DataFrame:
    """Every raw pitch row with failing rules and its route (valid or quarantine)."""
    a = Q.route(annotated_pitches(spark, base_dir, run_date), errors_only)
    return a.select("pitch_id", "ingest_ts", "source", "errors", "warnings", "target")


def write_dq_split(spark: SparkSession, base_dir: str, silver_dir: str, quarantine_dir: str,
                   run_date: dt.date = DEFAULT_RUN_DATE, errors_only: bool = False) -> None:
    """Write valid rows (input columns) to silver and quarantined rows with their issues."""
    raw = read_table(spark, base_dir, "pitch_log")
    valid, quarantine = Q.split(raw, pitch_rules(run_date), errors_only)
    overwrite_table(valid, silver_dir)
    overwrite_table(quarantine, quarantine_dir)


_RULES_SQL = """
WITH n AS (SELECT *, count(*) OVER (PARTITION BY pitch_id) AS n_id FROM pitch_log),
f AS (SELECT pitch_id, ingest_ts, source,
  list_sort(list_filter([
    CASE WHEN batter_id IS NULL THEN 'batter_id_not_null' END,
    CASE WHEN batting_avg < 0 OR batting_avg > 1 THEN 'batting_avg_in_range' END,
    CASE WHEN game_date > DATE '2025-12-31' THEN 'game_date_not_future' END,
    CASE WHEN game_id IS NULL THEN 'game_id_not_null' END,
    CASE WHEN pitch_id IS NULL THEN 'pitch_id_not_null' END,
    CASE WHEN pitch_id IS NOT NULL AND n_id > 1 THEN 'pitch_id_unique' END,
    CASE WHEN start_speed < 40 OR start_speed > 110 THEN 'pitch_speed_in_range' END,
    CASE WHEN pitcher_id IS NULL THEN 'pitcher_id_not_null' END,
    CASE WHEN start_speed IS NULL OR start_speed <= 0 THEN 'speed_above_min' END
  ], lambda x: x IS NOT NULL)) AS errors,
  list_sort(list_filter([
    CASE WHEN inning < 1 OR inning > 20 THEN 'inning_in_range' END,
    CASE WHEN pitch_type NOT IN ('FF','SI','SL','CU','CH','FC','KC','FS') THEN 'pitch_type_in_enum' END
  ], lambda x: x IS NOT NULL)) AS warnings
  FROM n)
"""

PITCH_DQ_ANNOTATE_SQL = _RULES_SQL + """
SELECT pitch_id, ingest_ts, source, errors, warnings,
       CASE WHEN len(errors) > 0 OR len(warnings) > 0 THEN 'quarantine' ELSE 'valid' END AS target
FROM f
"""


def pitch_dq_failures_by_rule(spark: SparkSession, base_dir: str,
                              run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Rows failing each rule, with severity."""
    return Q.failures_by_rule(annotated_pitches(spark, base_dir, run_date))


PITCH_DQ_FAILURES_BY_RULE_SQL = _RULES_SQL + """
SELECT rule_name, severity, count(*) AS failures FROM (
  SELECT unnest(errors) AS rule_name, 'error' AS severity FROM f
  UNION ALL SELECT unnest(warnings), 'warn' FROM f) t
GROUP BY 1, 2
"""


def pitch_dq_history(spark: SparkSession, base_dir: str, run_id: str = "run-0001",
                     run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The rows one run appends to the quality history: overall and per rule."""
    t = Q.rule_totals(annotated_pitches(spark, base_dir, run_date), pitch_rules(run_date))
    return t.select(F.lit(run_id).alias("run_id"), "rule_name", "total", "failing",
                    F.try_divide((F.col("total") - F.col("failing")) * 100.0, F.col("total")).alias("pass_rate"))


def append_dq_history(spark: SparkSession, base_dir: str, history_dir: str, run_id: str,
                      run_date: dt.date = DEFAULT_RUN_DATE) -> None:
    """Add one run to the history table; running the same run id again replaces its rows."""
    rows = pitch_dq_history(spark, base_dir, run_id, run_date)
    current = read_current(spark, history_dir)
    if current is not None:
        current = current.filter(F.col("run_id") != run_id)
    overwrite_table(replace_by_key(current, rows, ["run_id", "rule_name"]), history_dir)


_RULE_NAMES = [r.name for r in pitch_rules()]

PITCH_DQ_HISTORY_SQL = _RULES_SQL + """
, t AS (SELECT count(*) AS total,
          count(*) FILTER (WHERE len(errors) > 0 OR len(warnings) > 0) AS f_all,
""" + ",\n".join(
    f"          count(*) FILTER (WHERE list_contains({'errors' if r.severity == 'error' else 'warnings'}, "
    f"'{r.name}')) AS f_{r.name}" for r in pitch_rules()) + """
        FROM f)
SELECT 'run-0001' AS run_id, 'ALL' AS rule_name, total, f_all AS failing, 100.0 * (total - f_all) / total AS pass_rate
FROM t
""" + "".join(
    f"UNION ALL SELECT 'run-0001', '{n}', total, f_{n}, 100.0 * (total - f_{n}) / total FROM t\n"
    for n in _RULE_NAMES)


# ---------------------------------------------------------------------------
# Contract of the silver pitch table
# ---------------------------------------------------------------------------

def _contract_frame(spark: SparkSession, base_dir: str, candidate: DataFrame) -> tuple[DataFrame, list]:
    games = read_table(spark, base_dir, "games").select("game_id").distinct().withColumn("_g", F.lit(True))
    players = (read_table(spark, base_dir, "players").select(F.col("player_id").alias("pitcher_id"))
               .distinct().withColumn("_p", F.lit(True)))
    n_id = F.count(F.lit(1)).over(Window.partitionBy("pitch_id"))
    frame = (candidate.withColumn("_n_id", n_id)
             .join(games, "game_id", "left").join(players, "pitcher_id", "left"))
    s = F.col("start_speed")
    constraints = [
        Q.Constraint("pk", True, lambda: F.col("pitch_id").isNull() | (F.col("_n_id") > 1)),
        Q.Constraint("fk_game", False, lambda: F.col("_g").isNull()),
        Q.Constraint("fk_pitcher", False, lambda: F.col("pitcher_id").isNotNull() & F.col("_p").isNull()),
        Q.Constraint("not_null_game_date", False, lambda: F.col("game_date").isNull()),
        Q.Constraint("check_speed", True, lambda: s.isNotNull() & ~((s > 0) & (s <= 110))),
        Q.Constraint("check_zone", True, lambda: ~F.coalesce(F.col("sz_top") > F.col("sz_bot"), F.lit(False))),
    ]
    return frame, constraints


def pitch_table_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per declared constraint of the candidate silver pitch table."""
    frame, constraints = _contract_frame(spark, base_dir, pitch_silver(spark, base_dir))
    return Q.check_contract(frame, constraints)


def write_checked_silver(spark: SparkSession, base_dir: str, table_dir: str) -> str:
    """Write the silver pitch table only if its hard constraints hold; then assert the key is unique."""
    candidate = pitch_silver(spark, base_dir)
    frame, constraints = _contract_frame(spark, base_dir, candidate)
    Q.enforce(Q.check_contract(frame, constraints).collect())  # one row per constraint
    path = overwrite_table(candidate, table_dir)
    Q.assert_unique(spark.read.parquet(path), ["pitch_id"])
    return path


PITCH_TABLE_CONTRACT_SQL = f"""
WITH s AS ({PITCH_SILVER_SQL}),
c AS (SELECT s.*, count(*) OVER (PARTITION BY s.pitch_id) AS n_id,
             g.game_id IS NOT NULL AS has_game, p.player_id IS NOT NULL AS has_pitcher
      FROM s LEFT JOIN (SELECT DISTINCT game_id FROM games) g ON g.game_id = s.game_id
      LEFT JOIN (SELECT DISTINCT player_id FROM players) p ON p.player_id = s.pitcher_id),
v AS (SELECT count(*) FILTER (WHERE pitch_id IS NULL OR n_id > 1) AS pk,
             count(*) FILTER (WHERE NOT has_game) AS fk_game,
             count(*) FILTER (WHERE pitcher_id IS NOT NULL AND NOT has_pitcher) AS fk_pitcher,
             count(*) FILTER (WHERE game_date IS NULL) AS not_null_game_date,
             count(*) FILTER (WHERE start_speed IS NOT NULL AND NOT (start_speed > 0 AND start_speed <= 110))
               AS check_speed,
             count(*) FILTER (WHERE NOT coalesce(sz_top > sz_bot, false)) AS check_zone
      FROM c)
SELECT 'pk' AS constraint_name, pk AS violations, true AS hard, pk = 0 AS passed FROM v
UNION ALL SELECT 'fk_game', fk_game, false, fk_game = 0 FROM v
UNION ALL SELECT 'fk_pitcher', fk_pitcher, false, fk_pitcher = 0 FROM v
UNION ALL SELECT 'not_null_game_date', not_null_game_date, false, not_null_game_date = 0 FROM v
UNION ALL SELECT 'check_speed', check_speed, true, check_speed = 0 FROM v
UNION ALL SELECT 'check_zone', check_zone, true, check_zone = 0 FROM v
"""


# ---------------------------------------------------------------------------
# Orphans
# ---------------------------------------------------------------------------

SAMPLE_IDS = 5


def pitch_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest pitches whose game, pitcher or batter is unknown: count and smallest ids per relation."""
    raw = read_table(spark, base_dir, "pitch_log").select("pitch_id", "game_id", "pitcher_id", "batter_id",
                                                          "ingest_ts")
    latest = latest_per_key(raw, ["pitch_id"], [F.col("ingest_ts").desc()])
    games = read_table(spark, base_dir, "games").select("game_id").distinct().withColumn("_g", F.lit(True))
    players = read_table(spark, base_dir, "players").select("player_id").distinct()
    f = (latest.join(games, "game_id", "left")
         .join(players.select(F.col("player_id").alias("pitcher_id"), F.lit(True).alias("_p")), "pitcher_id", "left")
         .join(players.select(F.col("player_id").alias("batter_id"), F.lit(True).alias("_b")), "batter_id", "left"))
    rel = F.explode(F.filter(F.array(
        F.when(F.col("game_id").isNotNull() & F.col("_g").isNull(), F.lit("game")),
        F.when(F.col("pitcher_id").isNotNull() & F.col("_p").isNull(), F.lit("pitcher")),
        F.when(F.col("batter_id").isNotNull() & F.col("_b").isNull(), F.lit("batter"))), lambda x: x.isNotNull()))
    orphans = f.select("pitch_id", rel.alias("relation"))
    counts = orphans.groupBy("relation").agg(F.count(F.lit(1)).alias("orphans"))
    # Smallest ids per relation: a ranked window with a limit, which Spark
    # pre-limits per partition before the shuffle.
    w = Window.partitionBy("relation").orderBy("pitch_id")
    samples = (orphans.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= SAMPLE_IDS)
               .groupBy("relation").agg(F.array_sort(F.collect_list("pitch_id")).alias("sample_ids")))
    relations = f.sparkSession.createDataFrame([("game",), ("pitcher",), ("batter",)], "relation string")
    return (relations.join(counts, "relation", "left").join(samples, "relation", "left")
            .select("relation", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"),
                    F.coalesce("sample_ids", F.array().cast("array<bigint>")).alias("sample_ids")))


PITCH_ORPHANS_SQL = f"""
WITH s AS ({PITCH_SILVER_SQL}),
o AS (SELECT 'game' AS relation, pitch_id FROM s WHERE game_id IS NOT NULL
        AND game_id NOT IN (SELECT game_id FROM games)
      UNION ALL SELECT 'pitcher', pitch_id FROM s WHERE pitcher_id IS NOT NULL
        AND pitcher_id NOT IN (SELECT player_id FROM players)
      UNION ALL SELECT 'batter', pitch_id FROM s WHERE batter_id IS NOT NULL
        AND batter_id NOT IN (SELECT player_id FROM players)),
r AS (SELECT * FROM (VALUES ('game'), ('pitcher'), ('batter')) v(relation))
SELECT r.relation, count(o.pitch_id) AS orphans,
       coalesce(list_sort(list_slice(list_sort(list(o.pitch_id) FILTER (WHERE o.pitch_id IS NOT NULL)), 1, 5)),
                []::BIGINT[]) AS sample_ids
FROM r LEFT JOIN o ON o.relation = r.relation
GROUP BY r.relation
"""


# ---------------------------------------------------------------------------
# Profiles and drift
# ---------------------------------------------------------------------------

def pitch_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of the raw pitch table."""
    return profile_columns(read_table(spark, base_dir, "pitch_log"))


def pitch_rule_suggest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate quality rules proposed from a full profile of the raw pitch table."""
    return suggest_rules(read_table(spark, base_dir, "pitch_log"))


def pitch_drift(spark: SparkSession, base_dir: str, base_season: int = 2024,
                current_season: int = 2025) -> DataFrame:
    """JS distance of pitch-type mix and KS statistic of speed, base season vs. each current day, per hand."""
    s = pitch_silver(spark, base_dir).select("game_date", "pitcher_hand", "pitch_type", "start_speed")
    s = s.withColumn("pitcher_hand", canonical_side("pitcher_hand"))
    base = s.filter(F.year("game_date") == base_season)
    cur = s.filter(F.year("game_date") == current_season)
    speed_ok = F.col("start_speed").between(40, 110)
    days = cur.groupBy("game_date", "pitcher_hand").agg(F.count(F.lit(1)).alias("n"))
    js = js_distance(base, cur, "pitch_type", ["pitcher_hand"], ["game_date", "pitcher_hand"])
    ks = ks_statistic(base.filter(speed_ok), cur.filter(speed_ok), "start_speed", ["pitcher_hand"],
                      ["game_date", "pitcher_hand"])
    return (days.join(js, ["game_date", "pitcher_hand"], "left").join(ks, ["game_date", "pitcher_hand"], "left")
            .select("game_date", "pitcher_hand", "n", F.col("js").alias("js_pitch_type"),
                    F.col("ks").alias("ks_speed")))


PITCH_DRIFT_SQL = f"""
WITH s AS ({PITCH_SILVER_SQL}),
b AS (SELECT * FROM s WHERE year(game_date) = 2024),
c AS (SELECT * FROM s WHERE year(game_date) = 2025),
days AS (SELECT game_date, pitcher_hand, count(*) AS n FROM c GROUP BY 1, 2),
bp AS (SELECT pitcher_hand, coalesce(pitch_type, '~null') AS v, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY pitcher_hand) AS p
       FROM b GROUP BY 1, 2),
cq AS (SELECT game_date, pitcher_hand, coalesce(pitch_type, '~null') AS v,
              count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY game_date, pitcher_hand) AS q
       FROM c GROUP BY 1, 2, 3),
g AS (SELECT coalesce(x.game_date, cq.game_date) AS game_date, coalesce(x.pitcher_hand, cq.pitcher_hand) AS pitcher_hand,
             coalesce(x.p, 0) AS p, coalesce(cq.q, 0) AS q
      FROM (SELECT d.game_date, d.pitcher_hand, bp.v, bp.p FROM days d JOIN bp ON bp.pitcher_hand = d.pitcher_hand) x
      FULL JOIN cq ON cq.game_date = x.game_date AND cq.pitcher_hand = x.pitcher_hand AND cq.v = x.v),
js AS (SELECT game_date, pitcher_hand,
              sqrt(greatest(sum(0.5 * CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
                              + 0.5 * CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END), 0)) AS js
       FROM g GROUP BY 1, 2),
hb AS (SELECT DISTINCT pitcher_hand FROM bp),
bs AS (SELECT pitcher_hand, start_speed AS x FROM b WHERE start_speed BETWEEN 40 AND 110),
cs AS (SELECT game_date, pitcher_hand, start_speed AS x FROM c WHERE start_speed BETWEEN 40 AND 110),
xs AS (SELECT d.game_date, d.pitcher_hand, t.x FROM days d JOIN (SELECT DISTINCT pitcher_hand, x FROM bs) t
         ON t.pitcher_hand = d.pitcher_hand
       UNION SELECT DISTINCT game_date, pitcher_hand, x FROM cs),
nb AS (SELECT pitcher_hand, count(*) AS tb FROM bs GROUP BY 1),
nc AS (SELECT game_date, pitcher_hand, count(*) AS tc FROM cs GROUP BY 1, 2),
ks AS (SELECT xs.game_date, xs.pitcher_hand,
              max(abs((SELECT count(*) FROM bs WHERE bs.pitcher_hand = xs.pitcher_hand AND bs.x <= xs.x) * 1.0 / nb.tb
                      - (SELECT count(*) FROM cs WHERE cs.game_date = xs.game_date AND cs.pitcher_hand = xs.pitcher_hand
                           AND cs.x <= xs.x) * 1.0 / nc.tc)) AS ks
       FROM xs JOIN nb ON nb.pitcher_hand = xs.pitcher_hand JOIN nc ON nc.game_date = xs.game_date
         AND nc.pitcher_hand = xs.pitcher_hand
       GROUP BY 1, 2)
SELECT d.game_date, d.pitcher_hand, d.n,
       CASE WHEN d.pitcher_hand IN (SELECT pitcher_hand FROM hb) THEN js.js END AS js_pitch_type, ks.ks AS ks_speed
FROM days d LEFT JOIN js ON js.game_date = d.game_date AND js.pitcher_hand = d.pitcher_hand
LEFT JOIN ks ON ks.game_date = d.game_date AND ks.pitcher_hand = d.pitcher_hand
"""


def write_pitch_event_log(spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> str:
    """Run the pitch rules as one pipeline update per ingest day and write the JSON event log."""
    from diamondlake.operators.event_log import quality_events
    from diamondlake.sources.tables import work_dir
    events = quality_events(annotated_pitches(spark, base_dir, run_date), pitch_rules(run_date),
                            "pitch_log", F.to_date("ingest_ts"))
    path = work_dir(spark, base_dir, "event_log", "pitch_log")
    events.write.mode("overwrite").json(path)
    return path


def expectation_log_parse(spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Write the pitch pipeline's event log, then parse it into pass and fail counts per expectation."""
    from diamondlake.operators.event_log import expectation_counts
    path = write_pitch_event_log(spark, base_dir, run_date)
    log = spark.read.schema("id string, timestamp timestamp, event_type string, dataset string, "
                            "update_id string, details string").json(path)
    return expectation_counts(log)
