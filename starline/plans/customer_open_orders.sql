WITH releases AS (
  SELECT r.release_key, l.po_line_key, l.po_key, l.part_key, r.ship_date, r.due_date,
         CASE WHEN regexp_full_match(r.quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(r.quantity) AS DOUBLE) END AS ordered,
         CASE WHEN regexp_full_match(r.quantity_shipped, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(r.quantity_shipped) AS DOUBLE) END AS shipped,
         (SELECT p.price FROM src_dated_price p
          WHERE p.po_line_key = l.po_line_key AND p.effective_from <= r.ship_date AND p.price IS NOT NULL
          ORDER BY p.effective_from DESC, p.price DESC LIMIT 1) AS price
  FROM src_release r JOIN src_po_line l ON CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INT) END = l.po_line_key
), customers AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(s.po_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(s.po_key) AS INT) END AS po,
         CASE WHEN s.customer_address_no IN (SELECT customer_address_no FROM src_customer_address) THEN s.customer_address_no END AS customer_address_no
  FROM src_po s
)
SELECT c.customer_address_no, count(*) AS open_releases, sum(ordered - shipped) AS open_quantity,
       sum((ordered - shipped) * price) AS open_value
FROM releases r LEFT JOIN customers c ON c.po = CASE WHEN regexp_full_match(r.po_key, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(split_part(trim(r.po_key), '.', 1) AS INT) END
WHERE ordered > shipped
GROUP BY c.customer_address_no
