"""Models trained on manual mappings and links, used to suggest new ones and flag likely errors."""
