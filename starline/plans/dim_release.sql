-- What the query returns, in DuckDB SQL over the source tables.
SELECT release_key, ship_date, due_date, po_line_key,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity_ordered,
       CASE WHEN regexp_full_match(quantity_shipped, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity_shipped) AS DOUBLE) END AS quantity_shipped
FROM src_release
