-- What the query returns, in DuckDB SQL over the source tables.
SELECT p.po_key, p.po_status_key, s.po_status
FROM src_po p
LEFT JOIN src_po_status s ON s.po_status_key = CASE WHEN regexp_full_match(p.po_status_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p.po_status_key) AS INTEGER) END
