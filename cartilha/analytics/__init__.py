"""Reports on municipalities, targets, regions and pupils."""
