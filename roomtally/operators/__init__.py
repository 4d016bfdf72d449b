"""Domain-independent table operators, designed to stay parallel under key skew."""
