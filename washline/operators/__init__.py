"""DataFrame-to-DataFrame transformations. They do not read tables, so they work with any Spark source."""
