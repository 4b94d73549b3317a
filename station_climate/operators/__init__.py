"""DataFrame-to-DataFrame operators over documents and observations."""
