-- What the query returns, in DuckDB SQL over the source tables.
SELECT po_line_key, CAST(count(*) AS BIGINT) AS price_rows,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices
FROM src_price
GROUP BY po_line_key
HAVING count(*) >= 2
