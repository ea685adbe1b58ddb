"""Raw export readers and table storage."""
