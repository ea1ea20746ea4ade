-- Uses: stg_orders, stg_customers, scd2_customers, scd2_products, mart_revenue_kpis, regions
SELECT 'stg_orders' AS model, 'staging' AS layer, 'view' AS materialized, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'stg_customers', 'staging', 'view', count(*) FROM stg_customers
UNION ALL SELECT 'dim_date', 'analytics', 'table', DATE '2025-12-31' - DATE '2023-01-01' + 1
UNION ALL SELECT 'dim_geography', 'analytics', 'table', count(*) FROM regions
UNION ALL SELECT 'dim_customers', 'analytics', 'table', count(*) FROM scd2_customers
UNION ALL SELECT 'dim_products', 'analytics', 'table', count(*) FROM scd2_products
UNION ALL SELECT 'fact_orders', 'analytics', 'table', count(*) FROM stg_orders
UNION ALL SELECT 'mart_revenue_kpis', 'analytics', 'table', count(*) FROM mart_revenue_kpis
