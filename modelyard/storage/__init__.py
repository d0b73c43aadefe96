"""Storage for output tables, the run log and saved models."""
