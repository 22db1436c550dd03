"""DataFrame operators: filters, windowed aggregates, lateness and line validation."""
