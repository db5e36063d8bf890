"""Domain-neutral operators: newest row per key, long-to-wide pivot, lien
JSON unnesting, connected components."""
