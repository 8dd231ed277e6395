-- What the query returns, in DuckDB SQL over the source tables.
SELECT h.shipper_key, h.freight_amount, l.release_key
FROM src_shipper h
LEFT JOIN src_shipper_line l ON CASE WHEN regexp_full_match(h.shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(h.shipper_key) AS INTEGER) END = CASE WHEN regexp_full_match(l.shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(l.shipper_key) AS INTEGER) END
