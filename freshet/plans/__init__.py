"""End-to-end jobs that chain the other packages from sources to published outputs."""
