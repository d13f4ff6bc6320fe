"""Data sources and sinks: landing files, sample orders, stored tables and the catalog."""
