-- What the query returns, in DuckDB SQL over the source tables.
SELECT p.po_key, p.order_no, p.po_date AS order_date, p.po_no AS customer_po, p.note,
       s.po_status, u.first_name || ' ' || u.last_name AS inside_sales, t.po_type
FROM src_po p
LEFT JOIN src_po_status s ON s.po_status_key = CASE WHEN regexp_full_match(p.po_status_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p.po_status_key) AS INTEGER) END
LEFT JOIN src_user u ON u.user_no = p.inside_sales
LEFT JOIN src_po_type t ON t.po_type_key = p.po_type_key
