"""DataFrame-to-DataFrame operators that split, profile and compare ratings."""
