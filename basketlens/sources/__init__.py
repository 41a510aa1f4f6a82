"""Readers that turn stored data into invoice lines."""
