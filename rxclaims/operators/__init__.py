"""DataFrame-to-DataFrame operators over a claims table."""
