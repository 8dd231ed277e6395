-- What the query returns, in DuckDB SQL over the source tables.
SELECT r.release_key, r.quantity_ordered, r.quantity_shipped,
       r.quantity_ordered - r.quantity_shipped AS quantity_remaining,
       p.price, r.quantity_ordered * p.price AS amount
FROM (SELECT release_key, ship_date, due_date, po_line_key,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity_ordered,
       CASE WHEN regexp_full_match(quantity_shipped, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(quantity_shipped) AS DOUBLE) END AS quantity_shipped
FROM src_release) r
LEFT JOIN src_price p ON p.po_line_key = CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INTEGER) END
