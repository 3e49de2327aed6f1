"""Input readers and table storage, always with an explicit schema."""
