"""Column-level helpers: list splitting, exact means and text normalisation."""
