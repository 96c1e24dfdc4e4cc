"""Maintain league trends as running sums, so that update cost scales with batch size rather than season size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.analytics.views import COUNTING_STATS, LEAGUE_MEANS
from hoopledger.functions.measures import decade
from hoopledger.functions.nulls import all_not_null
from hoopledger.functions.rounding import mean_of_sums_sql, sum_parts_sql
from hoopledger.operators.changes import ChangeSet, filter_by_keys
from hoopledger.operators.joins import null_safe_join
from hoopledger.scratch import write_scratch_table
from hoopledger.sources.stored_table import StoredTable
from hoopledger.workspace import Workspace

_SUM_PARTS_SQL = {
    stat: sum_parts_sql(stat, whole=stat in COUNTING_STATS)
    for stat, _ in LEAGUE_MEANS.values()
}
_SUM_EXPRESSIONS = {"total_game_entries": "1"} | {
    f"{stat}_{part}": sql
    for stat in _SUM_PARTS_SQL
    for part, sql in _SUM_PARTS_SQL[stat].items()
}
_PLAYER_KEY = ["season", "player_name"]


@dataclass(frozen=True)
class RunningTrends:
    """Incremental trends: ``table`` stores means and running sums, ``players`` stores line counts per player-season.

    Each row records the source table version of its last applied change, so a replayed batch is not double-counted.
    """

    table: StoredTable
    players: StoredTable

    @classmethod
    def open(
        cls, workspace: Workspace, name: str, empty_lines_df: DataFrame
    ) -> RunningTrends:
        players_df = _build_initial_player_counts(empty_lines_df)
        trends_table = workspace.table(
            name,
            _build_initial_trends(empty_lines_df, players_df),
            ["season"],
            partition_column="decade",
        )
        return cls(
            trends_table, workspace.table(f"{name}_players", players_df, _PLAYER_KEY)
        )

    def read(self) -> DataFrame:
        """Return the trends for seasons with at least one line."""
        seasons_df = self.table.read().filter(F.col("total_game_entries") > 0)
        return seasons_df.select(
            "season", "total_players", "total_game_entries", *LEAGUE_MEANS
        )

    def seed(self, rows: DataFrame) -> None:
        self.players.overwrite(_build_initial_player_counts(rows))
        self.table.overwrite(_build_initial_trends(rows, self.players.read()))

    def update(self, changes: ChangeSet, version: int) -> None:
        deltas_df = _compute_deltas(
            _count_player_lines(changes.entering),
            _count_player_lines(changes.leaving),
            _PLAYER_KEY,
        )
        players_df = _apply_deltas(self.players, deltas_df, ["lines"], version)
        player_count_delta = (F.col("lines") > 0).cast("long") - (
            F.col("lines_before") > 0
        ).cast("long")
        deltas_df = _compute_deltas(
            _season_sums(changes.entering), _season_sums(changes.leaving), ["season"]
        ).unionByName(
            players_df.select("season", player_count_delta.alias("total_players")),
            allowMissingColumns=True,
        )
        seasons_df = _apply_deltas(
            self.table, deltas_df, ["total_players", *_SUM_EXPRESSIONS], version
        )
        # Write the player counts last, since the trend deltas are derived from their previous values.
        for table, updates_df in (
            (self.table, _with_means(seasons_df)),
            (self.players, players_df),
        ):
            table.apply(
                ChangeSet(
                    table.read(), leaving=updates_df.limit(0), entering=updates_df
                )
            )
            table.compact_if_due()


def _count_player_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(all_not_null("player_name"))
        .groupBy(*_PLAYER_KEY)
        .agg(F.count("*").alias("lines"))
    )


def _season_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("season").agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in _SUM_EXPRESSIONS.items()]
    )


def _build_initial_player_counts(lines: DataFrame) -> DataFrame:
    return _count_player_lines(lines).withColumn("as_of", F.expr("0L"))


def _build_initial_trends(lines: DataFrame, players: DataFrame) -> DataFrame:
    counts_df = players.groupBy("season").agg(F.count("*").alias("total_players"))
    sums_df = null_safe_join(_season_sums(lines), counts_df, ["season"], "left").fillna(
        {"total_players": 0}
    )
    return _with_means(sums_df.withColumn("as_of", F.expr("0L")))


def _with_means(sums_df: DataFrame) -> DataFrame:
    mean_columns = {
        name: F.expr(
            mean_of_sums_sql(
                {part: f"{stat}_{part}" for part in _SUM_PARTS_SQL[stat]}, digits
            )
        )
        for name, (stat, digits) in LEAGUE_MEANS.items()
    }
    return sums_df.withColumns({**mean_columns, "decade": decade(F.col("season"))})


def _compute_deltas(
    added_df: DataFrame, removed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    negated_exprs = [
        name if name in keys else f"-{name} AS {name}" for name in removed_df.columns
    ]
    return added_df.unionByName(removed_df.selectExpr(*negated_exprs))


def _apply_deltas(
    table: StoredTable, deltas_df: DataFrame, sum_columns: Sequence[str], version: int
) -> DataFrame:
    """Return the stored totals plus ``deltas_df``, omitting keys that already have this version applied."""
    deltas_df = write_scratch_table(deltas_df)
    current_df = filter_by_keys(table.read(), deltas_df.select(*table.keys)).select(
        *table.keys, *sum_columns, "as_of"
    )
    new_totals = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns]
    previous_totals = [
        F.expr(f"sum(if(as_of IS NULL, 0, {name})) AS {name}_before")
        for name in sum_columns
    ]
    return write_scratch_table(
        current_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(*new_totals, *previous_totals, F.max("as_of").alias("as_of"))
        .filter(~F.col("as_of").eqNullSafe(version))
        .withColumn("as_of", F.lit(version).cast("long"))
    )
