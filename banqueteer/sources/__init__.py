"""Table readers, CSV loaders and writers that never overwrite a table being read."""
