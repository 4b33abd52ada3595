WITH {fact},
m AS (SELECT quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) AS md,
             quantile_cont(CAST(freight_total AS DOUBLE), 0.5) AS mf,
             quantile_cont(CAST(price_total AS DOUBLE), 0.5) AS mp FROM fact)
SELECT order_id,
  CASE WHEN delivery_days > md THEN 1 ELSE 0 END AS slow_delivery,
  CASE WHEN CAST(freight_total AS DOUBLE) > mf THEN 1 ELSE 0 END AS high_freight,
  CASE WHEN CAST(price_total AS DOUBLE) > mp THEN 1 ELSE 0 END AS high_price
FROM fact, m
