SELECT key_value, count(*) AS repeticiones, rank() OVER (ORDER BY count(*) DESC) AS repeat_rank
FROM spend_raw
GROUP BY key_value
HAVING repeticiones > 1
