"""Reports on the stored star schema: names, timing, growth, casting and co-stars.

Every ranking breaks ties by its key, so results are deterministic.
"""
