"""Readers for landed tables and the loaders that turn them into clean facts."""
