"""DataFrame -> DataFrame operators over features, the catalog, feed responses and selections."""
