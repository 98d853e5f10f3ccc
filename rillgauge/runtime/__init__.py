"""Runtime support for jobs: session setup, size thresholds, shared storage and concurrent actions."""
