"""Building blocks for scalable query plans: lineage truncation, skew-safe joins and ordering."""
