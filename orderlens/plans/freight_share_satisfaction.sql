WITH {fact}
SELECT CAST(CASE WHEN freight_total >= price_total THEN 100
    ELSE (SELECT max(b) FROM range(0, 100, 10) t(b) WHERE b = 0 OR freight_total * 100 >= b * price_total) END AS INTEGER) AS band_from,
  CAST(count(*) AS BIGINT) AS n_orders, avg(review_score) AS avg_score, 100.0 * avg(is_satisfied) AS satisfied_pct
FROM fact WHERE price_total > 0 GROUP BY 1
