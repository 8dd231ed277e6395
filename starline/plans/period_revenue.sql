WITH releases AS (
  SELECT r.release_key, l.po_line_key, l.po_key, l.part_key, r.ship_date, r.due_date,
         CASE WHEN regexp_full_match(r.quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(r.quantity) AS DOUBLE) END AS ordered,
         CASE WHEN regexp_full_match(r.quantity_shipped, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(r.quantity_shipped) AS DOUBLE) END AS shipped,
         (SELECT p.price FROM src_dated_price p
          WHERE p.po_line_key = l.po_line_key AND p.effective_from <= r.ship_date AND p.price IS NOT NULL
          ORDER BY p.effective_from DESC, p.price DESC LIMIT 1) AS price
  FROM src_release r JOIN src_po_line l ON CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INT) END = l.po_line_key
)
SELECT period, quarter, count(*) AS releases, sum(ordered - shipped) AS quantity_remaining, sum(ordered * price) AS amount
FROM (SELECT DISTINCT r.release_key, r.ordered, r.shipped, r.price, c.period_display AS period, 'Q' || c.quarter_group AS quarter
      FROM releases r LEFT JOIN src_period c ON r.ship_date >= c.begin_date AND r.ship_date < c.end_date)
GROUP BY period, quarter
