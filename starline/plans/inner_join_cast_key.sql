-- What the query returns, in DuckDB SQL over the source tables.
SELECT l.po_line_key, r.release_key
FROM src_po_line l
JOIN src_release r ON l.po_line_key = CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INTEGER) END
