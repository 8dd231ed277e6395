WITH headers AS (
  SELECT row_number() OVER () AS header, CASE WHEN regexp_full_match(shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(shipper_key) AS INT) END AS shipment, freight_amount
  FROM src_shipper WHERE freight_amount IS NOT NULL
), carried AS (
  SELECT CASE WHEN regexp_full_match(shipper_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(shipper_key) AS INT) END AS shipment, release_key, quantity
  FROM (SELECT DISTINCT * FROM src_shipped_quantity) WHERE quantity > 0
), shares AS (
  SELECT h.header, c.release_key,
         CASE WHEN c.quantity IS NULL THEN h.freight_amount
              ELSE h.freight_amount * c.quantity / sum(c.quantity) OVER (PARTITION BY h.header) END AS share
  FROM headers h LEFT JOIN carried c ON c.shipment = h.shipment
)
SELECT release_key, count(DISTINCT header) AS shipments, sum(share) AS freight_amount FROM shares GROUP BY release_key
