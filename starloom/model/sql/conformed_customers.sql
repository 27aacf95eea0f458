SELECT * EXCLUDE (sourcesystemkey, rep) FROM all_customers
