"""Output sinks for reports. Republishing overwrites the previous run's output."""
