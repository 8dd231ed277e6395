WITH releases AS MATERIALIZED (
  SELECT row_number() OVER () AS id, r.ship_date, l.po_key, l.part_key, CASE WHEN regexp_full_match(r.quantity, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(r.quantity) AS DOUBLE) END AS quantity,
         (SELECT p.price FROM src_dated_price p
          WHERE p.po_line_key = l.po_line_key AND p.effective_from <= r.ship_date AND p.price IS NOT NULL
          ORDER BY p.effective_from DESC, p.price DESC LIMIT 1) AS price
  FROM src_release r JOIN src_po_line l ON CASE WHEN regexp_full_match(r.po_line_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.po_line_key) AS INT) END = l.po_line_key
), customers AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(s.po_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(s.po_key) AS INT) END AS po,
         CASE WHEN s.customer_address_no IN (SELECT customer_address_no FROM src_customer_address) THEN s.customer_address_no END AS customer_address_no
  FROM src_po s
), members AS (
  SELECT r.id, r.quantity, r.quantity * r.price AS amount, c.customer_address_no, q.part_key, d.period_display AS period
  FROM releases r
  LEFT JOIN customers c ON c.po = CASE WHEN regexp_full_match(r.po_key, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(split_part(trim(r.po_key), '.', 1) AS INT) END
  LEFT JOIN src_part q ON q.part_key = CASE WHEN regexp_full_match(r.part_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(r.part_key) AS INT) END
  LEFT JOIN src_period d ON d.begin_date <= r.ship_date AND r.ship_date < d.end_date
), flags AS (
  SELECT * FROM (VALUES (true), (false)) a(by_customer), (VALUES (true), (false)) b(by_part), (VALUES (true), (false)) c(by_period)
), counted AS (
  SELECT DISTINCT by_customer, by_part, by_period, id, quantity, amount,
         CASE WHEN by_customer THEN customer_address_no END AS customer_address_no,
         CASE WHEN by_part THEN part_key END AS part_key,
         CASE WHEN by_period THEN period END AS period
  FROM members, flags
)
SELECT by_customer, by_part, by_period, customer_address_no, part_key, period,
       count(*) AS releases, sum(quantity) AS quantity, sum(amount) AS amount
FROM counted GROUP BY ALL
