-- What the query returns, in DuckDB SQL over the source tables.
SELECT release_key, po_line_key, CASE WHEN regexp_full_match(po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(po_line_key) AS INTEGER) END AS line_key_int
FROM src_release
