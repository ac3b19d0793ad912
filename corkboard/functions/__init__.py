"""Column expressions that use only Spark built-ins, never fail on bad data and ignore the session time zone."""
