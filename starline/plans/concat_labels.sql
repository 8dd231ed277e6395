-- What the query returns, in DuckDB SQL over the source tables.
SELECT user_no, first_name || ' ' || last_name AS full_name
FROM src_user
