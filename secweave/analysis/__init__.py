"""Migration analyses covering crosswalks, taxonomy, change history and duplicates."""
