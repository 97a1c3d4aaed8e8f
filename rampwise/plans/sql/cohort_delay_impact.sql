SELECT * FROM transfer_delay_impact
UNION ALL
SELECT * FROM ssr_delay_impact
