-- What the query returns, in DuckDB SQL over the source tables.
SELECT release_key, po_line_key, ship_date, due_date, quantity, quantity_shipped
FROM src_release
