WITH {fact},
g AS (
  SELECT category, CAST(count(*) AS BIGINT) AS n_orders, 100.0 * avg(is_late) AS late_pct,
    avg(review_score) FILTER (WHERE is_late = 1) AS avg_score_late,
    avg(review_score) FILTER (WHERE is_late = 0) AS avg_score_on_time
  FROM fact WHERE category IS NOT NULL GROUP BY category
)
SELECT CAST(row_number() OVER (ORDER BY round(avg_score_on_time - avg_score_late, 9) DESC NULLS LAST, category) AS INTEGER) AS rank,
  *, avg_score_on_time - avg_score_late AS score_gap
FROM g
