"""DataFrame -> DataFrame operators: cleaning, star schema, series, quality and analytics."""
