"""DataFrame-to-DataFrame operators over the books."""
