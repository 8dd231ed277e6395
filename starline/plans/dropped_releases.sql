-- What the query returns, in DuckDB SQL over the source tables.
SELECT r.release_key, r.po_line_key,
       CASE WHEN CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INTEGER) END IS NULL THEN 'bad_key' ELSE 'no_line' END AS reason
FROM src_release r
WHERE NOT EXISTS (SELECT 1 FROM src_po_line l WHERE l.po_line_key = CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INTEGER) END)
