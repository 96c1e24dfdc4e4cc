"""Monitor the box-score feed for filing delays and player absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopledger.analytics import cleaning
from hoopledger.functions.measures import decade
from hoopledger.functions.nulls import all_not_null
from hoopledger.sources.layouts import BOX_SCORES
from hoopledger.streaming.feeds import BOX_SCORE_FEED, run_stream
from hoopledger.workspace import Workspace

# A line is late if it is filed more than this many days after its game.
FILING_GRACE_DAYS = 2
# A gap of more than this many days between a player's games starts a new spell.
MAX_PAUSE_DAYS = 21


def filing_delays(raw_box_scores: DataFrame) -> DataFrame:
    """Return filed, played, undated and late line counts and the maximum delay per filing week (Monday to Sunday)."""
    filed_on = F.to_date("filed_at").alias("filed_on")
    lines_df = raw_box_scores.select(
        filed_on, *BOX_SCORES.typed_columns("game_date", "minutes")
    )
    delay_days = F.datediff("filed_on", "game_date")
    return lines_df.groupBy(
        F.date_sub("filed_on", F.weekday("filed_on")).alias("week_start")
    ).agg(
        F.count("*").alias("filed_lines"),
        F.count_if(cleaning.is_valid_row(BOX_SCORES)).alias("played_lines"),
        F.count_if(F.isnull("game_date")).alias("undated_lines"),
        F.count_if(delay_days > FILING_GRACE_DAYS).alias("late_lines"),
        F.max(delay_days).alias("max_delay_days"),
    )


def playing_days(raw_box_scores: DataFrame) -> DataFrame:
    """Collect the distinct ``days`` on which each player played. Set size is bounded by date range, not row count."""
    lines_df = raw_box_scores.select(
        *BOX_SCORES.typed_columns("player_name", "game_date", "minutes")
    )
    played_df = lines_df.filter(
        cleaning.is_valid_row(BOX_SCORES) & all_not_null("player_name")
    )
    return played_df.groupBy("player_name").agg(
        F.collect_set("game_date").alias("days")
    )


def playing_spells(player_days_df: DataFrame) -> DataFrame:
    """Sessionize each player's :func:`playing_days` into spells, splitting at gaps longer than ``MAX_PAUSE_DAYS``."""
    player_window = Window.partitionBy("player_name").orderBy("day")
    return (
        player_days_df.select("player_name", F.explode("days").alias("day"))
        .withColumn(
            "resumed",
            F.datediff("day", F.lag("day").over(player_window)) > MAX_PAUSE_DAYS,
        )
        .withColumn("spell", F.count_if("resumed").over(player_window))
        .groupBy("player_name", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("playing_days"),
        )
        .drop("spell")
    )


def stream_filing_delays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly metrics for the box-score feed: volume, played lines, unparseable dates and late filings."""
    workspace = Workspace(spark, out_dir)
    table_name = "live_filing_delays"

    def compute_weekly_metrics(raw_df: DataFrame) -> DataFrame:
        return filing_delays(raw_df).withColumn("decade", decade(F.year("week_start")))

    metrics_table = workspace.table(
        table_name,
        compute_weekly_metrics(BOX_SCORE_FEED.no_rows(spark)),
        ["week_start"],
        "decade",
    )
    # With one row per calendar week, the table is small enough to overwrite after every batch.
    run_stream(
        compute_weekly_metrics(BOX_SCORE_FEED.read(spark, data_dir)),
        "complete",
        metrics_table.overwrite,
        workspace,
        table_name,
        every,
    )
    return metrics_table.read().drop("decade")


def stream_playing_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each player's continuous playing spells. A late line can extend a spell or merge two."""
    workspace = Workspace(spark, out_dir)
    table_name = "live_playing_spells"

    def compute_spells(player_days_df: DataFrame) -> DataFrame:
        return playing_spells(player_days_df).withColumn(
            "last_year", F.year("last_day")
        )

    empty_spells_df = compute_spells(playing_days(BOX_SCORE_FEED.no_rows(spark)))
    spells_table = workspace.table(
        table_name, empty_spells_df, ["player_name", "last_day"], "last_year"
    )

    def upsert_spells(updated_players_df: DataFrame) -> None:
        spells_table.upsert(
            compute_spells(updated_players_df),
            keys=updated_players_df.select("player_name"),
        )

    run_stream(
        playing_days(BOX_SCORE_FEED.read(spark, data_dir)),
        "update",
        upsert_spells,
        workspace,
        table_name,
        every,
    )
    return spells_table.read().drop("last_year")
