WITH listed AS (
  SELECT DISTINCT po, part FROM (
    SELECT CASE WHEN regexp_full_match(po_key, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(split_part(trim(po_key), '.', 1) AS INT) END AS po,
           CASE WHEN regexp_full_match(part_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(part_key) AS INT) END::BIGINT AS part
    FROM src_po_line
  ) WHERE po IS NOT NULL AND part IN (SELECT part_key FROM src_part)
), counts AS (SELECT part, count(*) AS orders FROM listed GROUP BY part)
SELECT a.part AS part_a, b.part AS part_b, count(*) AS orders, any_value(m.orders) AS orders_a, any_value(n.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT po) FROM listed) / (any_value(m.orders) * any_value(n.orders)) AS lift
FROM listed a JOIN listed b ON a.po = b.po AND a.part < b.part
JOIN counts m ON m.part = a.part JOIN counts n ON n.part = b.part
GROUP BY a.part, b.part HAVING count(*) >= 5
