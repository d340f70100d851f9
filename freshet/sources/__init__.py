"""Source file readers and table persistence on shared storage."""
