"""Raw inputs: declared schemas, dated drop files and the raw history tables."""
