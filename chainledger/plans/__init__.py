"""Jobs and queries composed from the operators, taking (spark, folder)."""
