"""DataFrame-to-DataFrame operators over landed lines and clean trips."""
