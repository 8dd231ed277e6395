-- What the query returns, in DuckDB SQL over the source tables.
SELECT r.release_key, r.ship_date, p.period_display, p.quarter_group
FROM src_release r
LEFT JOIN src_period p ON r.ship_date >= p.begin_date AND r.ship_date < p.end_date
