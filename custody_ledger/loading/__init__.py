"""Jobs that write to the store. Each is idempotent and safe to restart after an interruption."""
