WITH {fact},
legs AS (
  SELECT f.is_late,
    CASE WHEN (epoch_us(p.approved_ts) - epoch_us(f.purchase_ts)) >= 0
         THEN (epoch_us(p.approved_ts) - epoch_us(f.purchase_ts)) / 86400000000.0 END AS approval,
    CASE WHEN (epoch_us(p.carrier_ts) - epoch_us(p.approved_ts)) >= 0
         THEN (epoch_us(p.carrier_ts) - epoch_us(p.approved_ts)) / 86400000000.0 END AS handover,
    CASE WHEN (epoch_us(f.delivered_ts) - epoch_us(p.carrier_ts)) >= 0
         THEN (epoch_us(f.delivered_ts) - epoch_us(p.carrier_ts)) / 86400000000.0 END AS transit
  FROM fact f JOIN parsed p ON p.order_id = f.order_id
)
SELECT is_late, CAST(count(*) AS BIGINT) AS n_orders, avg(approval) AS approval_days,
  avg(handover) AS handover_days, avg(transit) AS transit_days,
  CAST(count(*) FILTER (WHERE approval IS NOT NULL AND handover IS NOT NULL AND transit IS NOT NULL) AS BIGINT) AS n_complete
FROM legs GROUP BY is_late
