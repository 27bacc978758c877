"""Domain-agnostic joins, rankings and graph operations that handle data skew."""
