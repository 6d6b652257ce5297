"""Label actors with the gender that an external service infers from their names.

Labels are inferred from names alone and may not reflect a person's actual gender.
"""
