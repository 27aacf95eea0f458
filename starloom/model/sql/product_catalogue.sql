SELECT * EXCLUDE (composer) FROM all_products
