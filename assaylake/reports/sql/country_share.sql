SELECT *, 100 * revenue::DOUBLE / sum(revenue) OVER () AS share_pct FROM revenue_by_country
