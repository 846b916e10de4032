"""Statistical estimates and trained models built on the literacy data."""
