"""Keep stored tables up to date when sites send corrections or late data."""
