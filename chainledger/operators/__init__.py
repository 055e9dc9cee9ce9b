"""DataFrame-to-DataFrame operators over all tokens at once."""
