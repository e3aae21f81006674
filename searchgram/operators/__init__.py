"""DataFrame -> DataFrame operators over the search site's data."""
