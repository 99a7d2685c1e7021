"""Raw input readers and table storage."""
