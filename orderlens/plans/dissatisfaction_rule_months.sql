WITH {fact}, {rules},
monthly AS (SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, items FROM baskets JOIN fact USING (order_id)),
counts AS (
  SELECT antecedent, consequent, month, CAST(count(*) AS BIGINT) AS n_orders,
    CAST(count_if(list_has_all(items, antecedent)) AS BIGINT) AS n_antecedent,
    CAST(count_if(list_has_all(items, antecedent) AND list_has_all(items, consequent)) AS BIGINT) AS n_both,
    count_if(list_has_all(items, consequent)) AS n_consequent
  FROM rules, monthly WHERE list_contains(consequent, 'dissatisfied')
  GROUP BY ALL
)
SELECT antecedent, consequent, month, n_orders, n_antecedent, n_both,
  n_both / nullif(n_antecedent, 0) AS confidence,
  n_both / nullif(n_antecedent, 0) / nullif(n_consequent / n_orders, 0) AS lift
FROM counts
