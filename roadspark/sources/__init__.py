"""Readers of landed data: paged extracts, the type catalogue, saved changesets."""
