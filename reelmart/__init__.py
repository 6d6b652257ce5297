"""Load, label, audit and report on a catalog of films and TV shows with Apache Spark."""
