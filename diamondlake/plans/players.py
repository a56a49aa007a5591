"""Player reference data: canonical names, salaries, payroll and governed views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondlake.functions.codes import tier
from diamondlake.functions.money import parse_money
from diamondlake.functions.names import canonical_name, match_key
from diamondlake.sources.tables import read_table

# Salary brackets: (exclusive upper bound, label); at or above the last bound is '20M+'.
SALARY_BRACKETS = [(1_000_000, "<1M"), (5_000_000, "1-5M"), (10_000_000, "5-10M"),
                   (20_000_000, "10-20M")]
SALARY_TOP_BRACKET = "20M+"


def player_name_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical display name and accent-free match key per player."""
    p = read_table(spark, base_dir, "players")
    return p.select("player_id", "full_name", canonical_name("full_name").alias("canonical_name"),
                    match_key("full_name").alias("match_key"))


def canonical_name_sql(col: str) -> str:
    """The canonical-name rule as a SQL expression over ``col`` (DuckDB dialect)."""
    t = (f"regexp_replace(regexp_replace(trim({col}), '\\s+(jr\\.?|sr\\.?|ii|iii|iv|v)$', '', 'i'), "
         f"'\\s+', ' ', 'g')")
    return (f"(CASE WHEN strpos({t}, ',') > 0 THEN trim(substr({t}, strpos({t}, ',') + 1)) || ' ' || "
            f"trim(split_part({t}, ',', 1)) ELSE {t} END)")


def match_key_sql(col: str) -> str:
    return f"replace(strip_accents(lower({canonical_name_sql(col)})), '.', '')"


PLAYER_NAME_CANONICAL_SQL = f"""
SELECT player_id, full_name, {canonical_name_sql('full_name')} AS canonical_name,
       {match_key_sql('full_name')} AS match_key
FROM players
"""


def salaries(players: DataFrame) -> DataFrame:
    return players.select("player_id", "team_id", parse_money("salary_text").alias("salary"))


def player_salary_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary text as a number (bad values null) and the player's salary bracket."""
    s = salaries(read_table(spark, base_dir, "players"))
    return s.select("player_id", "salary",
                    tier("salary", SALARY_BRACKETS, SALARY_TOP_BRACKET).alias("bracket"))


_SALARY_SQL = r"""
SELECT player_id, team_id,
       CASE WHEN regexp_matches(regexp_replace(salary_text, '[$,\s]', '', 'g'),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(salary_text, '[$,\s]', '', 'g') AS DOUBLE) END AS salary
FROM players
"""

PLAYER_SALARY_PARSE_SQL = f"""
WITH s AS ({_SALARY_SQL})
SELECT player_id, salary,
       CASE WHEN salary IS NULL THEN NULL WHEN salary < 1000000 THEN '<1M' WHEN salary < 5000000 THEN '1-5M'
            WHEN salary < 10000000 THEN '5-10M' WHEN salary < 20000000 THEN '10-20M' ELSE '20M+' END AS bracket
FROM s
"""


def payroll_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: payroll, exact median salary and the top tenth of earners' share of payroll."""
    s = (salaries(read_table(spark, base_dir, "players"))
         .filter(F.col("team_id").isNotNull() & F.col("salary").isNotNull()))
    w = Window.partitionBy("team_id")
    ranked = (s.withColumn("_rank", F.row_number().over(w.orderBy(F.col("salary").desc())))
              .withColumn("_n", F.count(F.lit(1)).over(w)))
    top = F.when(F.col("_rank") <= F.ceil(F.col("_n") / 10.0), F.col("salary")).otherwise(0.0)
    return (ranked.groupBy("team_id")
            .agg(F.count(F.lit(1)).alias("players"), F.sum("salary").alias("payroll"),
                 F.percentile("salary", 0.5).alias("median_salary"), F.sum(top).alias("_top"))
            .select("team_id", "players", "payroll", "median_salary",
                    F.try_divide(F.col("_top") * 100.0, F.col("payroll")).alias("top_decile_share")))


PAYROLL_CONCENTRATION_SQL = f"""
WITH s AS ({_SALARY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY salary DESC) AS rk,
             count(*) OVER (PARTITION BY team_id) AS n
      FROM s WHERE team_id IS NOT NULL AND salary IS NOT NULL)
SELECT team_id, count(*) AS players, sum(salary) AS payroll, median(salary) AS median_salary,
       100.0 * sum(CASE WHEN rk <= ceil(n / 10.0) THEN salary ELSE 0 END) / sum(salary) AS top_decile_share
FROM r GROUP BY team_id
"""


def governed_player_view(spark: SparkSession, base_dir: str, viewer_teams: list[int] | None = None,
                         may_see_salary: bool = False) -> DataFrame:
    """Players visible to a viewer: row filter by team, salary masked unless allowed.

    ``viewer_teams=None`` means all teams (and free agents); otherwise only
    players of the listed teams are returned.
    """
    p = read_table(spark, base_dir, "players")
    if viewer_teams is not None:
        p = p.filter(F.col("team_id").isin(*viewer_teams))
    salary = F.col("salary_text") if may_see_salary else F.lit(None).cast("string")
    return p.select("player_id", "full_name", "team_id", "primary_position", salary.alias("salary_text"))


GOVERNED_PLAYER_VIEW_SQL = """
SELECT player_id, full_name, team_id, primary_position, CAST(NULL AS VARCHAR) AS salary_text FROM players
"""
