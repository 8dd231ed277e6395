-- What the query returns, in DuckDB SQL over the source tables.
SELECT l.shipper_key, l.release_key
FROM src_shipper_line l
WHERE NOT EXISTS (SELECT 1 FROM src_shipper h WHERE CASE WHEN regexp_full_match(h.shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(h.shipper_key) AS INTEGER) END = CASE WHEN regexp_full_match(l.shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(l.shipper_key) AS INTEGER) END)
