"""Readers and writers for raw tables, CSV exports, salary deliveries, stored tables and the catalog."""
