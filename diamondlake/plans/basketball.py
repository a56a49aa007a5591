"""Basketball game logs and season tables from scraped season pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diamondlake.operators.dedupe import latest_per_key
from diamondlake.sources.html import html_table_rows
from diamondlake.sources.tables import read_table

LOGS = ("team_game_log_reg", "team_game_log_post")
COUNTS = ("pts", "fg", "fga", "fg3", "ft", "fta", "orb", "drb", "tov")
#: How many possessions a free throw attempt ends on average.
FREE_THROW = 0.44


def game_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every game row of the landed season pages, as text by cell name; rows without a date are none."""
    pages = read_table(spark, base_dir, "landed_files").where("kind = 'stat_page'").withColumn("html", F.col("content").cast("string"))
    attribute = lambda name: F.nullif(F.regexp_extract("html", rf'<body[^>]*\b{name}="([^"]*)"', 1), F.lit(""))
    named = pages.withColumns({"team_code": attribute("data-team"), "season_end_year": attribute("data-season").try_cast("int")})
    rows = html_table_rows(named, keep=("file_path", "landed_ts", "team_code", "season_end_year"))
    dated = rows.withColumn("game_date", F.expr("try_cast(trim(cells['date']) AS date)"))
    return dated.where(F.col("table_id").isin(*LOGS) & F.col("game_date").isNotNull())


def _over(part: Column, whole: Column) -> Column:
    return F.try_divide(part, F.nullif(whole, F.lit(0.0)))


def team_game_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per team and game with the four factors, possessions and ratings; the page that landed last counts."""
    rows = game_rows(spark, base_dir)
    numbers = {side + c: F.expr(f"try_cast(trim(cells['{side}{c}']) AS int)") for side in ("", "opp_") for c in COUNTS}
    text = lambda name: F.nullif(F.trim(F.col("cells")[name]), F.lit(""))
    typed = rows.select("team_code", "season_end_year", "game_date", "landed_ts", "file_path", "row_index",
                        (F.col("table_id") == "team_game_log_post").alias("is_playoff"), text("opp_name_abbr").alias("opponent"),
                        (F.coalesce(text("game_location"), F.lit("")) != "@").alias("is_home"), *[c.alias(n) for n, c in numbers.items()])
    newest = latest_per_key(typed, ["team_code", "season_end_year", "game_date"], [F.col("landed_ts").desc(), F.col("file_path").desc()])
    n = {name: F.col(name) for name in numbers}
    used = lambda side: n[side + "fga"] + FREE_THROW * n[side + "fta"] - n[side + "orb"] + n[side + "tov"]
    factors = {
        "won": n["pts"] > n["opp_pts"], "efg": _over(n["fg"] + 0.5 * n["fg3"], n["fga"]),
        "tov_pct": _over(n["tov"], n["fga"] + FREE_THROW * n["fta"] + n["tov"]), "orb_pct": _over(n["orb"], n["orb"] + n["opp_drb"]),
        "ft_rate": _over(n["ft"], n["fga"]), "possessions": (used("") + used("opp_")) / 2}
    rated = newest.withColumns(factors)
    return rated.select("team_code", "season_end_year", "game_date", "is_playoff", "opponent", "is_home", "pts", "opp_pts", "won",
                        "efg", "tov_pct", "orb_pct", "ft_rate", "possessions", _over(100 * n["pts"], F.col("possessions")).alias("off_rtg"),
                        _over(100 * n["opp_pts"], F.col("possessions")).alias("def_rtg"))


def basketball_team_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per team and season with a regular-season game: record, home record, mean factors and ratings."""
    regular, home = ~F.col("is_playoff"), ~F.col("is_playoff") & F.col("is_home")
    mean = lambda c: F.avg(F.when(regular, c))
    summed = team_game_log(spark, base_dir).groupBy("team_code", "season_end_year").agg(
        F.count_if(regular).alias("games"), F.count_if(regular & F.col("won")).alias("wins"),
        F.count_if(home).alias("home_games"), F.count_if(home & F.col("won")).alias("home_wins"), F.count_if("is_playoff").alias("playoff_games"),
        *[mean(F.col(c)).alias(c) for c in ("efg", "tov_pct", "orb_pct", "ft_rate", "off_rtg", "def_rtg")],
        mean(F.col("off_rtg") - F.col("def_rtg")).alias("net_rtg"))
    return summed.where("games > 0").select(
        "team_code", "season_end_year", "games", "wins", (100 * F.col("wins") / F.col("games")).alias("win_pct"), "home_games", "home_wins",
        "playoff_games", "efg", "tov_pct", "orb_pct", "ft_rate", "off_rtg", "def_rtg", "net_rtg")
