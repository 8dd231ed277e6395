-- What the query returns, in DuckDB SQL over the source tables.
SELECT r.release_key, r.ship_date,
       CAST((SELECT count(*) FROM src_period p
             WHERE r.ship_date >= p.begin_date AND r.ship_date < p.end_date) AS BIGINT) AS periods
FROM src_release r
WHERE (SELECT count(*) FROM src_period p
       WHERE r.ship_date >= p.begin_date AND r.ship_date < p.end_date) <> 1
