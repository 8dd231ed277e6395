WITH orders AS (
  SELECT CASE WHEN regexp_full_match(po_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(po_key) AS INT) END AS po, min(po_date) AS po_date
  FROM src_po GROUP BY 1
), releases AS (
  SELECT q.part_key, o.po_date, r.ship_date,
         CASE WHEN regexp_full_match(r.quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(r.quantity) AS DOUBLE) END AS ordered,
         CASE WHEN regexp_full_match(r.quantity_shipped, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(r.quantity_shipped) AS DOUBLE) END AS shipped
  FROM src_release r
  JOIN src_po_line l ON l.po_line_key = CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INT) END
  JOIN orders o ON o.po = CASE WHEN regexp_full_match(l.po_key, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(split_part(trim(l.po_key), '.', 1) AS INT) END
  LEFT JOIN src_part q ON q.part_key = CASE WHEN regexp_full_match(l.part_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(l.part_key) AS INT) END
), at_end AS (
  SELECT c.period, c.end_date, r.part_key, CASE WHEN r.ship_date < c.end_date THEN r.ordered - r.shipped ELSE r.ordered END AS quantity
  FROM (SELECT DISTINCT period_display AS period, end_date FROM src_period) c JOIN releases r ON r.po_date < c.end_date
)
SELECT period, end_date, part_key, count(*) AS open_releases, sum(quantity) AS open_quantity
FROM at_end WHERE quantity > 0 GROUP BY period, end_date, part_key
