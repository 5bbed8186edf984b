SELECT * FROM sales_wide
