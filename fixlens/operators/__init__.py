"""DataFrame -> DataFrame operators over whole tables (all projects at once)."""
