"""Reading and writing: declared schemas, the stores, CSV uploads and reports, saved pages."""
