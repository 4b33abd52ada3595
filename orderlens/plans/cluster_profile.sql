WITH {fact}, {segments}
SELECT segment, CAST(count(*) AS BIGINT) AS n_persons, avg(recency) AS recency,
  avg(frequency) AS frequency, avg(CAST(monetary AS DOUBLE)) AS monetary
FROM seg GROUP BY segment
