-- uses: clean_box_scores, clean_season_stats, clean_salaries
WITH RECURSIVE
named AS (
    SELECT *, nullif(regexp_replace(lower(strip_accents(player_name)), '\PL', '', 'g'), '') AS folded
    FROM (
        SELECT 'stats' AS source, player_name, season, team, season::BIGINT - age AS born FROM clean_season_stats
        UNION ALL SELECT DISTINCT 'box', player_name, season, team, NULL FROM clean_box_scores
        UNION ALL SELECT 'salary', player_name, season, NULL, NULL FROM clean_salaries
    )
),
years AS (SELECT DISTINCT folded, born FROM named WHERE folded IS NOT NULL AND born IS NOT NULL),
earlier_years AS (
    SELECT folded, born, born AS reached FROM years
    UNION
    SELECT chain.folded, chain.born, years.born
    FROM earlier_years AS chain JOIN years ON years.folded = chain.folded AND years.born = chain.reached - 1
),
people AS (SELECT folded, born, folded || ':' || min(reached) AS person_id FROM earlier_years GROUP BY folded, born),
anchors AS (FROM named JOIN people USING (folded, born)),
others AS (FROM named ANTI JOIN people USING (folded, born)),
candidates AS (
    SELECT own, anchor FROM others AS own JOIN anchors AS anchor ON own.folded = anchor.folded
    UNION ALL
    SELECT own, anchor
    FROM (FROM others ANTI JOIN people USING (folded)) AS own
    JOIN anchors AS anchor ON own.season = anchor.season AND abs(len(own.folded) - len(anchor.folded)) <= 1
    WHERE list_bool_or([
        own.folded[:cut] = anchor.folded[:cut]
        AND list_has_any(
            [own.folded[cut + 1:], own.folded[cut + 2:]], [anchor.folded[cut + 1:], anchor.folded[cut + 2:]]
        )
        FOR cut IN range(len(own.folded) + 1)
    ])
),
chosen AS (
    SELECT own, min(anchor.person_id) AS person_id, count(DISTINCT anchor.person_id) > 1 AS ambiguous
    FROM (
        FROM candidates
        QUALIFY rank() OVER (
            PARTITION BY own ORDER BY abs(own.season - anchor.season), (own.team = anchor.team) IS NOT TRUE
        ) = 1
    )
    GROUP BY own
)
SELECT source, player_name, season, team, person_id, false AS ambiguous FROM anchors
UNION ALL
SELECT source, player_name, season, team, coalesce(person_id, folded), ambiguous IS TRUE
FROM others LEFT JOIN chosen ON own IS NOT DISTINCT FROM others
