WITH r AS (
  SELECT release_key, ship_date,
    CASE WHEN regexp_full_match(trim(po_line_key), '[+-]?[0-9]+') THEN TRY_CAST(trim(po_line_key) AS INTEGER) END AS line,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity_ordered
  FROM src_release
), p AS (
  SELECT po_line_key AS priced_line, effective_from, max(price) AS price
  FROM src_dated_price WHERE price IS NOT NULL GROUP BY ALL
)
SELECT release_key, po_line_key, ship_date, quantity_ordered, effective_from, price, quantity_ordered * price AS amount
FROM r JOIN src_po_line l ON r.line = l.po_line_key
ASOF LEFT JOIN p ON l.po_line_key = p.priced_line AND r.ship_date >= p.effective_from
