"""Readers. Every reader takes an explicit schema; nothing is inferred from data."""
