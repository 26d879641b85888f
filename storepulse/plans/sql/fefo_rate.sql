-- Expiry-order breaches among the newest log rows over orders, beverages and fresh juices left out.
WITH snap AS (
@latest_expiry_snapshot@
),
sales AS (
@store_sales@
),
agg AS (
  SELECT country_code AS country, date_ AS day, ds_code, min(ds_name) AS ds_name, count(*) AS skus_total,
         count(*) FILTER (WHERE fefo_breach) AS skus_breached, sum(exp_nl_units) AS breach_units,
         sum(coalesce(ex_nl_value, 0)) AS value
  FROM snap
  WHERE NOT coalesce(lower(category) = 'beverages', false)
    AND NOT coalesce(lower(sub_category) = 'fresh juices', false)
  GROUP BY 1, 2, 3)
SELECT agg.country, agg.day, agg.ds_code, ds_name, skus_total::BIGINT AS skus_total,
       skus_breached::BIGINT AS skus_breached, breach_units::BIGINT AS breach_units,
       round(value, 2)::DOUBLE AS ex_nl_value, sales.orders, CASE WHEN sales.orders > 0 THEN ((2 * 100000 * CAST(skus_breached AS HUGEINT) + sales.orders) // (2 * CAST(sales.orders AS HUGEINT)))::DOUBLE / 1000 END AS fefo_pct_orders
FROM agg JOIN sales ON agg.ds_code = sales.ds_code AND agg.day = sales.day
WHERE skus_breached > 0 AND sales.orders > 0
