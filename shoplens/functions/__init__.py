"""Column-level functions: time keys, app-log JSON, change-feed row images, masking."""
