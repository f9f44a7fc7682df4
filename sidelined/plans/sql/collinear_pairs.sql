-- uses: corr_matrix
SELECT *, abs(r) >= 0.9 AS strong FROM corr_matrix
WHERE abs(r) >= 0.5 AND column_a < column_b AND 'log_next_season_days' NOT IN (column_a, column_b)
