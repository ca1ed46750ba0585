"""Reports and jobs over the catalogue, grouped by subject."""
