WITH changes AS (
  SELECT *, CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity) AS DOUBLE) END
          - CASE WHEN regexp_full_match(quantity_shipped, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity_shipped) AS DOUBLE) END AS remaining,
         row_number() OVER (PARTITION BY release_key ORDER BY change_no) AS nth,
         count(*) OVER (PARTITION BY release_key) AS changes
  FROM (SELECT DISTINCT * FROM src_release_change)
)
SELECT l.release_key, l.changes, l.change_no AS last_change_no, l.change_kind = 'delete' AS deleted, l.ship_date,
       l.remaining AS quantity_remaining, f.ship_date AS first_ship_date,
       date_diff('day', f.ship_date::DATE, l.ship_date::DATE) AS days_moved
FROM changes l JOIN changes f ON f.release_key = l.release_key AND f.nth = 1
WHERE l.nth = l.changes
