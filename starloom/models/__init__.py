"""Table builders of the three subject areas: music, listening lookups, arrivals."""
