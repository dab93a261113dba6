"""Query plan helpers for running at scale: size-checked broadcasts, skew handling and lineage truncation."""
