"""DataFrame -> DataFrame operators for cleaning, scoring and reporting sales."""
