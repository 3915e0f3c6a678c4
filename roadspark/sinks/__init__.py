"""Writers: ;-separated CSV/TXT exports and changeset documents."""
