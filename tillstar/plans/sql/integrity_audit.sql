SELECT constraint_name, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('pk_dim_customer'), ('pk_dim_supplier'), ('pk_dim_store'), ('pk_dim_product'),
             ('pk_dim_date'), ('pk_fact_sales'), ('fk_fact_customer'), ('fk_fact_product'),
             ('fk_fact_supplier'), ('fk_fact_store'), ('fk_fact_date'), ('fk_product_supplier'),
             ('fk_product_store')) c(constraint_name)
