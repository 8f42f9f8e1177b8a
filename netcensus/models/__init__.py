"""Training tables, boosted-tree models and their evaluation."""
