"""The star schema: staging, dimensions, facts, and the view over them."""
