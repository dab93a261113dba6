"""Join-based graph algorithms for accounts and hashtags. Each iteration is checkpointed to shared storage."""
