-- What the query returns, in DuckDB SQL over the source tables.
SELECT l.po_line_key, d.part_key
FROM src_po_line l
LEFT JOIN src_part d ON d.part_key = CASE WHEN regexp_full_match(l.part_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(l.part_key) AS INTEGER) END
