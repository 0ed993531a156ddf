"""Dataset descriptions, landing readers and table storage."""
