rfm AS (
  SELECT customer_unique_id,
    CAST(floor((epoch_us((SELECT max(purchase_ts) FROM fact)) - epoch_us(max(purchase_ts))) / 86400000000.0) AS BIGINT) AS recency,
    CAST(count(*) AS BIGINT) AS frequency,
    CAST(sum(price_total) AS DECIMAL(32,2)) AS monetary
  FROM fact GROUP BY customer_unique_id
),
rfm_stats AS (
  SELECT avg(CAST(recency AS DOUBLE)) AS mr, stddev_pop(CAST(recency AS DOUBLE)) AS sr,
         avg(CAST(frequency AS DOUBLE)) AS mf, stddev_pop(CAST(frequency AS DOUBLE)) AS sf,
         avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS sm
  FROM rfm
),
seg AS (
  SELECT customer_unique_id, recency, frequency, monetary,
    CASE WHEN frequency >= 2 THEN 0 WHEN recency <= 90 THEN 1 WHEN monetary > 200 THEN 2 ELSE 3 END AS segment,
    coalesce((CAST(recency AS DOUBLE) - mr) / CASE WHEN coalesce(sr, 0) = 0 THEN 1 ELSE sr END, 0) AS zr,
    coalesce((CAST(frequency AS DOUBLE) - mf) / CASE WHEN coalesce(sf, 0) = 0 THEN 1 ELSE sf END, 0) AS zf,
    coalesce((CAST(monetary AS DOUBLE) - mm) / CASE WHEN coalesce(sm, 0) = 0 THEN 1 ELSE sm END, 0) AS zm
  FROM rfm, rfm_stats
)
