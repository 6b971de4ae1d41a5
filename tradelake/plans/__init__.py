"""Jobs that maintain the lake on storage: bronze, manifest, silver, quality, gold."""
