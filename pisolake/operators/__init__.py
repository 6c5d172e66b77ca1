"""Domain logic as DataFrame transformations, independent of storage locations."""
