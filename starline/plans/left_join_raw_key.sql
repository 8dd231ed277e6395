-- What the query returns, in DuckDB SQL over the source tables.
SELECT p.po_key, p.inside_sales, u.first_name, u.last_name
FROM src_po p
LEFT JOIN src_user u ON u.user_no = p.inside_sales
