SELECT load_vs_delay_slope
FROM delay_regression
