"""Entity resolution: assign person IDs that merge name variants and distinguish players with the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopledger.analytics.identity import MIN_BIRTH_YEAR_GAP
from hoopledger.analytics.views import STINT_KEY
from hoopledger.functions.names import normalize_name
from hoopledger.functions.nulls import all_not_null
from hoopledger.operators.fuzzy import join_within_one_edit
from hoopledger.operators.joins import (
    prepare_skew_join_lookup,
    disable_broadcast,
    null_safe_join,
)
from hoopledger.scratch import write_scratch_table


def resolve_person_ids(
    box_scores: DataFrame, stats: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Assign a ``person_id`` to every ``box`` score stint, season ``stats`` stint and ``salary`` row.

    Names are compared ignoring case, accents and non-letters. Statistics rows with an age are *anchors*; anchors with
    the same name share an ID unless a gap of at least ``MIN_BIRTH_YEAR_GAP`` splits their birth years. Other rows match
    the same-name anchors in the nearest season, falling back to same-season anchors at edit distance 1. Anchors on the
    same team take precedence. If several candidates remain, the row gets the lowest ID and is flagged ``ambiguous``.
    Unmatched rows use their normalized name as the ID.
    """
    records = write_scratch_table(_union_name_records(box_scores, stats, salaries))
    is_anchor = all_not_null("folded", "born")
    anchors = write_scratch_table(_assign_anchor_person_ids(records.filter(is_anchor)))
    non_anchors = records.filter(~is_anchor)
    matches = _match_to_anchors(non_anchors.filter(all_not_null("folded")), anchors)
    resolved = null_safe_join(
        non_anchors,
        disable_broadcast(prepare_skew_join_lookup(matches)),
        ["folded", "season", "team"],
        "left",
    )
    combined = anchors.unionByName(resolved, allowMissingColumns=True).fillna(
        {"ambiguous": False}
    )
    return combined.select(
        "source",
        *STINT_KEY,
        F.coalesce("person_id", "folded").alias("person_id"),
        "ambiguous",
    )


def _union_name_records(
    box_scores: DataFrame, stats: DataFrame, salaries: DataFrame
) -> DataFrame:
    birth_year = F.col("season").cast("bigint") - F.col("age")
    records = (
        stats.select(
            F.lit("stats").alias("source"), *STINT_KEY, birth_year.alias("born")
        )
        .unionByName(
            box_scores.select(F.lit("box").alias("source"), *STINT_KEY).distinct(),
            allowMissingColumns=True,
        )
        .unionByName(
            salaries.selectExpr("'salary' AS source", "player_name", "season"),
            allowMissingColumns=True,
        )
    )
    return records.withColumn(
        "folded", F.nullif(normalize_name(F.col("player_name")), F.lit(""))
    )


def _assign_anchor_person_ids(anchors: DataFrame) -> DataFrame:
    # One row per name and birth year, so the number of distinct years bounds each window partition.
    name_window = Window.partitionBy("folded").orderBy("born")
    birth_year = F.col("born")
    is_same_person = (
        birth_year - F.lag(birth_year).over(name_window) < MIN_BIRTH_YEAR_GAP
    )
    person_ids = (
        anchors.select("folded", "born")
        .distinct()
        .withColumn("first_year", F.when(is_same_person, None).otherwise(birth_year))
        .select(
            "folded",
            "born",
            F.concat_ws(":", "folded", F.max("first_year").over(name_window)).alias(
                "person_id"
            ),
        )
    )
    return anchors.join(
        disable_broadcast(prepare_skew_join_lookup(person_ids)), ["folded", "born"]
    )


def _match_to_anchors(non_anchors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Match each name, season and team to a person ID. Anchors are pre-aggregated to min and max IDs per join key."""
    anchor_key = ["anchor_name", "anchor_season"]
    id_bounds = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    ids = anchors.select("folded", "season", "team", "person_id", "person_id").toDF(
        *anchor_key, "team", "lowest", "highest"
    )
    ids_by_team = ids.groupBy(*anchor_key, "team").agg(
        F.struct(*id_bounds).alias("own_team")
    )
    ids_by_season = ids.groupBy(*anchor_key).agg(*id_bounds)

    min_id = F.coalesce(F.min("own_team.lowest"), F.min("lowest"))
    max_id = F.coalesce(F.max("own_team.highest"), F.max("highest"))
    candidates = _find_nearest_anchor_keys(
        non_anchors.select("folded", "season").distinct(),
        ids_by_season.select(*anchor_key),
    )
    stints = non_anchors.select("folded", "season", "team").distinct()
    return (
        null_safe_join(stints, disable_broadcast(candidates), ["folded", "season"])
        .join(disable_broadcast(prepare_skew_join_lookup(ids_by_season)), anchor_key)
        .join(disable_broadcast(ids_by_team), [*anchor_key, "team"], "left")
        .groupBy("folded", "season", "team")
        .agg(min_id.alias("person_id"), (min_id != max_id).alias("ambiguous"))
    )


def _find_nearest_anchor_keys(
    query_keys: DataFrame, anchor_keys: DataFrame
) -> DataFrame:
    """Return the candidate anchor names and seasons for each normalized name (``folded``) and ``season``."""

    def season_gap(anchor_season):
        return F.coalesce(
            F.abs(anchor_season.cast("bigint") - F.col("season")), F.lit(0)
        )

    seasons_by_name = anchor_keys.groupBy(F.col("anchor_name").alias("folded")).agg(
        F.collect_list("anchor_season").alias("seasons")
    )
    exact_matches = (
        query_keys.join(disable_broadcast(seasons_by_name), "folded")
        .withColumn("least_gap", F.array_min(F.transform("seasons", season_gap)))
        .withColumn(
            "anchor_season",
            F.explode(
                F.filter(
                    "seasons", lambda season: season_gap(season) == F.col("least_gap")
                )
            ),
        )
        .select(
            "folded", "season", F.col("folded").alias("anchor_name"), "anchor_season"
        )
    )
    unmatched = query_keys.join(
        disable_broadcast(seasons_by_name), "folded", "anti"
    ).withColumnRenamed("season", "anchor_season")
    fuzzy_matches = join_within_one_edit(
        unmatched, "folded", anchor_keys, "anchor_name", ["anchor_season"]
    )
    return exact_matches.unionByName(
        fuzzy_matches.withColumn("season", F.col("anchor_season")).drop("distance")
    )
