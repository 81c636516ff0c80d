-- @uses db_changes users sales
SELECT p.id, p.name, CAST(coalesce(s.units, 0) AS BIGINT) AS value,
       CAST(floor(coalesce(s.units, 0) / 100) AS BIGINT) AS band
FROM base_province p
LEFT JOIN (SELECT province_id, sum(sku_num) AS units FROM sale_detail WHERE dt = '{day}' GROUP BY province_id) s
  ON s.province_id = CAST(p.id AS VARCHAR)
