"""Building blocks that know nothing about accounts: expressions, exact statistics, skew handling."""
