-- With a singular covariance matrix, the smallest solution is the covariances over its trace.
SELECT n,
       if(n > 5, if(ll > 0, ly / ll, 0), NULL) AS load_vs_delay_slope,
       CASE WHEN n <= 5 THEN NULL WHEN solvable THEN (ll * sy - sl * ly) / (ss * ll - sl * sl)
            ELSE coalesce(sy / nullif(ss + ll, 0), 0) END AS delay_coeff_special_needs,
       CASE WHEN n <= 5 THEN NULL WHEN solvable THEN (ss * ly - sl * sy) / (ss * ll - sl * sl)
            ELSE coalesce(ly / nullif(ss + ll, 0), 0) END AS delay_coeff_load_factor
FROM (
  SELECT count(*) AS n, var_pop(special_needs_ratio) AS ss, var_pop(pax_load_factor) AS ll,
         covar_pop(special_needs_ratio, pax_load_factor) AS sl,
         covar_pop(special_needs_ratio, departure_delay_minutes) AS sy,
         covar_pop(pax_load_factor, departure_delay_minutes) AS ly,
         ss * ll - sl * sl > 1e-10 * ss * ll AS solvable
  FROM feature_table
  WHERE departure_delay_minutes IS NOT NULL)
