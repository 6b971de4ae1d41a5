"""DataFrame operators of the silver, quality, gold and analysis layers."""
