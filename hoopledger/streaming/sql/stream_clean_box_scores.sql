-- uses: clean_box_scores
SELECT * FROM clean_box_scores
