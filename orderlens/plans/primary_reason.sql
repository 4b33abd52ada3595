WITH {fact},
m AS (SELECT quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) AS md,
             quantile_cont(CAST(freight_total AS DOUBLE), 0.5) AS mf,
             quantile_cont(CAST(price_total AS DOUBLE), 0.5) AS mp FROM fact)
SELECT order_id,
  CASE WHEN is_late = 1 THEN 'late'
       WHEN delivery_days > md THEN 'slow_delivery'
       WHEN CAST(freight_total AS DOUBLE) > mf THEN 'high_freight'
       WHEN CAST(price_total AS DOUBLE) > mp THEN 'high_price'
       ELSE 'other' END AS reason
FROM fact, m WHERE is_satisfied = 0
