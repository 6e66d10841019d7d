"""Plans that write tables: the full build, incremental refresh and backfill."""
