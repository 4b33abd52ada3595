"""orderlens: customer-satisfaction analytics for marketplace orders on Apache Spark.

The package turns raw marketplace exports (orders, reviews, items, payments,
products, buyers and two lookups) into one row per delivered, reviewed order
and then answers, as Spark jobs, what drives good and bad reviews:
descriptive statistics, KPIs, dissatisfaction drivers, classifiers, a score
regression, RFM segments and association rules.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
