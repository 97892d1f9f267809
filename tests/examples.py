"""Test inputs small enough to verify by hand."""

# With distance 1 and threshold 3: a dense cell, two uncertain points, and six sure outliers.
TINY_POINTS = [
    *[(0.1, 0.1), (0.2, 0.1), (0.1, 0.2), (0.2, 0.2), (0.2, 0.2)],
    *[(1.0, 0.1), (-0.9, -0.9)],
    *[(5.0, 5.0), (6.0, 5.0), (-4.0, 7.0), (10.0, -3.0), (10.0, -3.0), (10.0, -3.0)],
]

# In the first 20 items, "7" has a frequency of 40% and "3" exactly 25%.
STREAM_ITEMS = "7 3 7 10 7 3 2 7 3 100 7 3 10 7 -1 3 10 7 9 7 555 555 3 3".split()
