-- @uses db_changes users sales
SELECT b.band, count(m.order_detail_id)::BIGINT AS n,
       CAST(count(m.order_detail_id) AS DOUBLE) / nullif((SELECT count(*) FROM sale_matches), 0) AS pct
FROM (VALUES ('<20', 0), ('20-30', 1), ('>30', 2), ('unknown', 3)) b(band, i)
LEFT JOIN (SELECT order_detail_id,
                  CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '<20'
                       WHEN user_age <= 30 THEN '20-30' ELSE '>30' END AS band
           FROM sale_matches) m ON m.band = b.band
GROUP BY b.band
