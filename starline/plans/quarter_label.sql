-- What the query returns, in DuckDB SQL over the source tables.
SELECT period_display, quarter_group, 'Q' || CAST(quarter_group AS VARCHAR) AS quarter
FROM src_period
