SELECT metric, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.9) AS p90
FROM (VALUES ('wheelchair_ratio'), ('umnr_ratio'), ('medical_ratio'), ('blind_ratio'),
             ('deaf_ratio'), ('pet_ratio')) metrics(metric)
LEFT JOIN (UNPIVOT (SELECT * FROM ssr_category_ratios) ON COLUMNS('_ratio$')
           INTO NAME metric VALUE x) USING (metric)
GROUP BY metric
