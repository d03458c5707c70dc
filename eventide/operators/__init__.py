"""Reusable DataFrame operators: windowed and distinct counts, top-N, skew-split
ordinals and as-of lookups, interval matching, arrival-order prefix maxima."""
