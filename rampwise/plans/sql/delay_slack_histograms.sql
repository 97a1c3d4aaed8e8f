SELECT *
FROM feature_histograms
WHERE metric IN ('departure_delay_minutes', 'slack_minutes')
