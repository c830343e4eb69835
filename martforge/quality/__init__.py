"""Data quality: declarative checks, quarantine, profiling and check suggestions."""
