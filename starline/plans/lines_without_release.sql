-- What the query returns, in DuckDB SQL over the source tables.
SELECT l.po_line_key, l.po_key, l.part_key
FROM src_po_line l
WHERE NOT EXISTS (SELECT 1 FROM src_release r WHERE CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INTEGER) END = l.po_line_key)
