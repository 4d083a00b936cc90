"""Sinks: tables, hourly text folders, the console and output topics."""
