"""Raw and clean table schemas, readers, writers and catalog publishing."""
