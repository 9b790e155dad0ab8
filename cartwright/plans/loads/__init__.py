"""Jobs that load, merge and publish tables. Each is idempotent and safe to restart."""
