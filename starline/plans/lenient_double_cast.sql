-- What the query returns, in DuckDB SQL over the source tables.
SELECT release_key, quantity, CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity_value
FROM src_release
