-- @uses db_changes users sales
SELECT coalesce(user_gender, 'unknown') AS gender, count(*)::BIGINT AS n,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM sale_matches) AS pct
FROM sale_matches GROUP BY 1
