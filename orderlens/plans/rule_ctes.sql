med AS (SELECT quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) AS md,
               quantile_cont(CAST(freight_total AS DOUBLE), 0.5) AS mf,
               quantile_cont(CAST(price_total AS DOUBLE), 0.5) AS mp FROM fact),
baskets AS (
  SELECT order_id, list_sort(list_filter([
      CASE WHEN is_late = 1 THEN 'late' END,
      CASE WHEN delivery_days > md THEN 'slow_delivery' END,
      CASE WHEN CAST(freight_total AS DOUBLE) > mf THEN 'high_freight' END,
      CASE WHEN CAST(price_total AS DOUBLE) > mp THEN 'high_price' END,
      CASE WHEN is_installment = 1 THEN 'installments' END,
      CASE WHEN is_satisfied = 0 THEN 'dissatisfied' END], lambda x: x IS NOT NULL)) AS items
  FROM fact, med
),
universe AS (SELECT ['dissatisfied', 'high_freight', 'high_price', 'installments', 'late', 'slow_delivery'] AS u),
candidates AS (
  SELECT list_sort(list_filter(u, lambda x, i: (m >> (i - 1)) & 1 = 1)) AS items
  FROM universe, range(1, 64) t(m)
),
itemsets AS (
  SELECT c.items, CAST(count(b.order_id) AS BIGINT) AS n_baskets,
    count(b.order_id) / (SELECT count(*) FROM baskets) AS support
  FROM candidates c LEFT JOIN baskets b ON list_has_all(b.items, c.items)
  GROUP BY c.items
  HAVING count(b.order_id) / (SELECT count(*) FROM baskets) >= 0.02
),
splits AS (
  SELECT items, support,
    list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 1) AS antecedent,
    list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 0) AS consequent
  FROM itemsets, range(1, 64) t(m)
  WHERE len(items) >= 2 AND m < (1 << len(items)) - 1
),
rules AS (
  SELECT s.antecedent, s.consequent, s.support, s.support / a.support AS confidence,
    s.support / a.support / c.support AS lift
  FROM splits s JOIN itemsets a ON a.items = s.antecedent JOIN itemsets c ON c.items = s.consequent
  WHERE s.support / a.support >= 0.35
)
