"""Plans for building and querying the star-schema warehouse."""
