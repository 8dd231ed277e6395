-- What the query returns, in DuckDB SQL over the source tables.
SELECT 'src_shipper' AS table_name, 'shipper_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE shipper_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE shipper_key IS NOT NULL AND CASE WHEN regexp_full_match(shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(shipper_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_shipper
UNION ALL
SELECT 'src_shipper_line' AS table_name, 'shipper_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE shipper_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE shipper_key IS NOT NULL AND CASE WHEN regexp_full_match(shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(shipper_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_shipper_line
UNION ALL
SELECT 'src_po' AS table_name, 'po_status_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE po_status_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE po_status_key IS NOT NULL AND CASE WHEN regexp_full_match(po_status_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(po_status_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_po
UNION ALL
SELECT 'src_po' AS table_name, 'po_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE po_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE po_key IS NOT NULL AND CASE WHEN regexp_full_match(po_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(po_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_po
UNION ALL
SELECT 'src_po_line' AS table_name, 'po_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE po_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE po_key IS NOT NULL AND CASE WHEN regexp_full_match(po_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(po_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_po_line
UNION ALL
SELECT 'src_po_line' AS table_name, 'part_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE part_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE part_key IS NOT NULL AND CASE WHEN regexp_full_match(part_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(part_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_po_line
UNION ALL
SELECT 'src_release' AS table_name, 'po_line_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE po_line_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE po_line_key IS NOT NULL AND CASE WHEN regexp_full_match(po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(po_line_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_release
UNION ALL
SELECT 'src_release' AS table_name, 'release_key' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE release_key IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE release_key IS NOT NULL AND CASE WHEN regexp_full_match(release_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(release_key) AS INTEGER) END IS NULL) AS BIGINT) AS failed_rows
FROM src_release
