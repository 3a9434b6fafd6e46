SELECT feed, n_silver AS n_valid, n_quarantined, n_bronze AS n_total,
       if(n_total = 0, 100, 100 * n_valid / n_total) AS health_pct,
       if(n_total = 0, '100%', printf('%.1f%%', round_even(1000 * n_valid / n_total, 0) / 10))
           AS health_text
FROM refresh_silver
