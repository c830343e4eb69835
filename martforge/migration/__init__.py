"""Legacy table migration: data dictionary, type mapping, text unloads and migration order."""
