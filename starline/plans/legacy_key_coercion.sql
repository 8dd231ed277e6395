-- What the query returns, in DuckDB SQL over the source tables.
SELECT po_line_key, po_key, CASE WHEN regexp_full_match(po_key, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(regexp_extract(po_key, '([+-]?[0-9]+)', 1) AS INTEGER) END AS po_key_int
FROM src_po_line
