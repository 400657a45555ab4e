"""Readers of landed feeds and payload documents, layer tables and exports."""
