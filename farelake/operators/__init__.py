"""DataFrame-to-DataFrame transformations. They do not depend on storage paths or start streaming queries."""
