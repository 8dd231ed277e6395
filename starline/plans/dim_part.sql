-- What the query returns, in DuckDB SQL over the source tables.
SELECT part_key, part_no, name, revision, part_no || '-' || revision AS item_no
FROM src_part
