"""Store exports: database bulk-load files, pseudonymized research releases and retention-purged copies."""
