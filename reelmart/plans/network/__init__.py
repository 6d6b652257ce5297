"""Graph analytics on actors, countries and titles, connected through shared titles."""
