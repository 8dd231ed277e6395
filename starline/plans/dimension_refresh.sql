-- What the query returns, in DuckDB SQL over the source tables.
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT customer_address_no AS customer_key, customer_address_code AS ship_to
FROM src_customer_address)
UNION ALL SELECT 'dim_shipper', CAST(count(*) AS BIGINT) FROM (SELECT h.shipper_key, h.freight_amount, l.release_key
FROM src_shipper h
LEFT JOIN src_shipper_line l ON CASE WHEN regexp_full_match(h.shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(h.shipper_key) AS INTEGER) END = CASE WHEN regexp_full_match(l.shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(l.shipper_key) AS INTEGER) END)
UNION ALL SELECT 'dim_po', CAST(count(*) AS BIGINT) FROM (SELECT p.po_key, p.order_no, p.po_date AS order_date, p.po_no AS customer_po, p.note,
       s.po_status, u.first_name || ' ' || u.last_name AS inside_sales, t.po_type
FROM src_po p
LEFT JOIN src_po_status s ON s.po_status_key = CASE WHEN regexp_full_match(p.po_status_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p.po_status_key) AS INTEGER) END
LEFT JOIN src_user u ON u.user_no = p.inside_sales
LEFT JOIN src_po_type t ON t.po_type_key = p.po_type_key)
UNION ALL SELECT 'dim_part', CAST(count(*) AS BIGINT) FROM src_part
UNION ALL SELECT 'dim_release', CAST(count(*) AS BIGINT) FROM src_release
