"""Approximate cosine nearest neighbour search over balanced posting lists (Chen et al., "SPANN", NeurIPS 2021)."""
