"""Models trained on the catalog, the collections and the request log."""
