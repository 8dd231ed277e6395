-- What the query returns, in DuckDB SQL over the source tables.
SELECT po_key, order_no, po_date AS order_date, po_no AS customer_po, note
FROM src_po
