-- uses: two_head_forward
SELECT player_id, season_id, predicted_days,
    row_number() OVER (ORDER BY predicted_days DESC, player_id, season_id) AS place
FROM two_head_forward QUALIFY place <= count(*) OVER () // 10
