"""Readers and writers: input tables, raw stores, stored API pages and responses."""
