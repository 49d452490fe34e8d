"""DataFrame -> DataFrame operators: events, rollup, monitoring, quality, loading, scheduling."""
