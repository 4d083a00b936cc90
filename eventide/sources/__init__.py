"""Readers of topic records and consumer-group commit history."""
