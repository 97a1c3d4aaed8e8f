SELECT *
FROM country_summary
WHERE place <= 10
