"""Named queries and end-to-end jobs over the trip tables."""
