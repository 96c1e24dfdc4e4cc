-- uses: averages_before_and_after_fixes
SELECT * EXCLUDE (corrected) FROM averages_before_and_after_fixes WHERE NOT corrected
