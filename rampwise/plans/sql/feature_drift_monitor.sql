WITH samples AS (
  SELECT d.day, v.feature, v.x, v.day = d.day AS is_own
  FROM (SELECT DISTINCT day FROM feature_values) d
  JOIN feature_values v ON v.day BETWEEN d.day - 7 AND d.day
), gaps AS (
  SELECT *, count(*) FILTER (is_own) OVER rising / count(*) FILTER (is_own) OVER peers
            - count(*) FILTER (NOT is_own) OVER rising
              / nullif(count(*) FILTER (NOT is_own) OVER peers, 0) AS gap
  FROM samples
  WINDOW peers AS (PARTITION BY day, feature), rising AS (PARTITION BY day, feature ORDER BY x)
)
SELECT day, feature, count(*) FILTER (is_own) AS n, count(*) FILTER (NOT is_own) AS baseline_n,
       max(abs(gap)) AS distance, 1.63e0 * sqrt(1 / n + 1 / nullif(baseline_n, 0)) AS threshold,
       coalesce(distance > threshold, false) AS drifted
FROM gaps
GROUP BY day, feature
