WITH {fact}, {rules}
SELECT items, n_baskets, support FROM itemsets
