"""Reading, typing, writing and storing the shop's tables."""
