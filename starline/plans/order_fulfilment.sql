WITH book AS (
  SELECT DISTINCT p.po_key, p.order_no, p.po_no AS customer_po, s.po_status, u.first_name || ' ' || u.last_name AS inside_sales, t.po_type
  FROM src_po p
  LEFT JOIN src_po_status s ON s.po_status_key = CASE WHEN regexp_full_match(p.po_status_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p.po_status_key) AS INT) END
  LEFT JOIN src_user u ON u.user_no = p.inside_sales
  LEFT JOIN src_po_type t ON t.po_type_key = p.po_type_key
), releases AS (
  SELECT CASE WHEN regexp_full_match(po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(po_line_key) AS INT) END AS line, due_date,
         CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS ordered,
         CASE WHEN regexp_full_match(quantity_shipped, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity_shipped) AS DOUBLE) END AS shipped
  FROM src_release
)
SELECT b.po_key, b.order_no, b.customer_po, b.po_status, b.inside_sales, b.po_type,
       count(DISTINCT l.po_line_key) AS po_lines, count(r.line) AS releases,
       sum(r.ordered) AS quantity_ordered, sum(r.shipped) AS quantity_shipped,
       count(*) FILTER (WHERE r.ordered > r.shipped) AS open_releases,
       min(r.due_date) FILTER (WHERE r.ordered > r.shipped) AS next_due_date
FROM book b
LEFT JOIN src_po_line l ON CASE WHEN regexp_full_match(l.po_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(l.po_key) AS INT) END = CASE WHEN regexp_full_match(b.po_key, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(split_part(trim(b.po_key), '.', 1) AS INT) END
LEFT JOIN releases r ON r.line = l.po_line_key
GROUP BY ALL
