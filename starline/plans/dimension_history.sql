WITH e AS (
  SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS n, lead(exported_at) OVER (ORDER BY exported_at) AS next_at
  FROM (SELECT DISTINCT exported_at FROM src_part_export)
), v AS (
  SELECT part_key, part_no, name, revision, exported_at, n, next_at,
    n - row_number() OVER (PARTITION BY part_key, part_no, name, revision ORDER BY n) AS run
  FROM (SELECT DISTINCT * FROM src_part_export) JOIN e USING (exported_at)
)
SELECT part_key, part_no, name, revision, part_no || '-' || revision AS item_no,
  min(exported_at) AS valid_from, nullif(max(coalesce(next_at, TIMESTAMP '9999-01-01')), TIMESTAMP '9999-01-01') AS valid_to
FROM v GROUP BY part_key, part_no, name, revision, run
