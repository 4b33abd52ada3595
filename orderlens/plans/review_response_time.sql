WITH reviews AS (
  SELECT DISTINCT review_id, review_score, review_creation_date, review_answer_timestamp FROM order_reviews
),
parsed AS (
  SELECT review_score,
    CASE WHEN regexp_full_match(trim(review_creation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(trim(review_creation_date) AS TIMESTAMP) END AS created,
    CASE WHEN regexp_full_match(trim(review_answer_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(trim(review_answer_timestamp) AS TIMESTAMP) END AS answered
  FROM reviews
),
timed AS (
  SELECT review_score, CAST(created AS DATE) AS review_date, (epoch_us(answered) - epoch_us(created)) / 3600000000.0 AS hours
  FROM parsed WHERE answered >= created
)
SELECT review_date, CAST(count(*) AS BIGINT) AS n_reviews, avg(hours) AS avg_hours, min(hours) AS min_hours,
  quantile_cont(hours, 0.25) AS q1_hours, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.75) AS q3_hours,
  max(hours) AS max_hours, avg(hours) FILTER (WHERE review_score >= 4) AS avg_hours_satisfied,
  avg(hours) FILTER (WHERE review_score < 4) AS avg_hours_dissatisfied
FROM timed GROUP BY review_date
