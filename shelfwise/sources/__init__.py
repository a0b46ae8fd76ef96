"""Sources: the table registry, COPY-compatible CSV, JDBC extracts and the stock API responses."""
