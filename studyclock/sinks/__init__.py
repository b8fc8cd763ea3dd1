"""Output sinks: atomically updated tables and append-only logs."""
