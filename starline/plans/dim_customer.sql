-- What the query returns, in DuckDB SQL over the source tables.
SELECT DISTINCT customer_address_no AS customer_key, customer_address_code AS ship_to
FROM src_customer_address
