"""Column expressions that are independent of the session time zone and use no Python UDFs."""
