"""Raw-table readers, loaders and publishing sinks."""
