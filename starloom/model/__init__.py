"""The two source systems, their conformed views and the tables of the sales star schema."""
