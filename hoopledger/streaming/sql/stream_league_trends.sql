-- uses: league_trends
SELECT * FROM league_trends
